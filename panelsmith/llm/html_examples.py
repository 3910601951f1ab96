"""Synthetic labelled pages for training the extractor when no real training data is available.

Pages combine common sections of varying length in three markup styles: semantic elements, containers with
descriptive class names, and bare containers. The extractor uses text length and links but not vocabulary,
so the text consists of repeated placeholder words.
"""

from __future__ import annotations

from random import Random

from pyspark.sql import DataFrame, SparkSession

from panelsmith.session import create_small_df

# Maps each page section to its semantic HTML tag.
SEMANTIC_TAGS = {
    "header": "header",
    "menu": "nav",
    "article": "article",
    "sidebar": "aside",
    "footer": "footer",
}
MARKUP_STYLES = ("semantic", "named", "semantic", "named", "bare")


def generate_example_pages(
    spark: SparkSession, count: int = 200, seed: int = 0
) -> DataFrame:
    """Generate labelled pages with columns ``html`` and ``content`` (the text of each article block)."""
    rng = Random(seed)
    pages = [
        _PageBuilder(rng, MARKUP_STYLES[index % len(MARKUP_STYLES)]).build()
        for index in range(count)
    ]
    return create_small_df(spark, pages, "html string, content array<string>")


class _PageBuilder:
    def __init__(self, rng: Random, style: str) -> None:
        self.random, self.style = rng, style
        self.content: list[str] = []

    def build(self) -> tuple[str, list[str]]:
        has_hints = self.style != "bare"
        max_words = 120 if has_hints else 14
        before = [
            self.part("notice", self.block("p", 4, max_words, linked=2)),
            self.part("header", self.block("h1", 1, 4) + self.block("p", 2, 9)),
            self.part("menu", self.links()),
            self.part("advert", self.block("p", 1, max_words)),
            self.block("div", 1, max_words),
        ]
        after = [
            self.part("related", self.block("h3", 1, 3) + self.links()),
            self.part(
                "comments",
                "".join(
                    self.block("p", 1, max_words)
                    for _ in range(self.random.randint(1, 3))
                ),
            ),
            self.part(
                "sidebar",
                self.block("h3", 1, 3) + self.block("p", 3, max_words) + self.links(),
            ),
            self.part(
                "footer",
                self.block("p", 2, max_words, linked=self.random.randint(0, 2)),
            ),
        ]
        head, tail = (
            "".join(part for part in parts if self.random.random() < 0.6)
            for parts in (before, after)
        )
        return (
            f"<html><body>{head}{self.part('article', self.article(has_hints))}{tail}</body></html>",
            self.content,
        )

    def article(self, has_hints: bool) -> str:
        """Generate the article's HTML.

        Without markup hints, only long paragraphs identify an article, so its body starts and ends with one.
        """
        blocks = [
            self.block("h1", 1, 14, content=True),
            self.block("p", 1 if has_hints else 20, 200, content=True),
        ]
        for _ in range(self.random.randint(0, 5)):
            kind = self.random.choice(
                ["heading", "short", "short", "link", "menu", "nothing"]
            )
            if kind == "heading":
                blocks.append(self.block("h2", 1, 8, content=True))
            elif kind == "short":
                blocks += [
                    self.block("p", 1, 14, content=True)
                    for _ in range(self.random.randint(1, 1 + 3 * has_hints))
                ]
            elif kind == "link" and has_hints:
                blocks.append(self.block("p", 1, 8, linked=8, content=True))
            elif kind == "menu":
                blocks.append(self.links())
            linked = self.random.choice([0, 0, 3])
            blocks.append(
                self.block(
                    "p",
                    1 if has_hints and not linked else 16,
                    300,
                    linked,
                    content=True,
                )
            )
        return "".join(blocks)

    def part(self, name: str, inner_html: str) -> str:
        if self.style == "semantic" and name in SEMANTIC_TAGS:
            return f"<{SEMANTIC_TAGS[name]}>{inner_html}</{SEMANTIC_TAGS[name]}>"
        return (
            f"<div>{inner_html}</div>"
            if self.style == "bare"
            else f'<div class="{name}">{inner_html}</div>'
        )

    def links(self) -> str:
        return f"<ul>{''.join(self.block('li', 1, 9, linked=9) for _ in range(self.random.randint(2, 6)))}</ul>"

    def block(
        self,
        tag: str,
        min_words: int,
        max_words: int,
        linked: int = 0,
        content: bool = False,
    ) -> str:
        words = ["story" if content else "frame"] * round(
            min_words * (max_words / min_words) ** self.random.random()
        )
        if content:
            self.content.append(" ".join(words))
        return f'<{tag}><a href="/">{" ".join(words[:linked])}</a> {" ".join(words[linked:])}</{tag}>'
