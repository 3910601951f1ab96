"""Entry point for ``python -m panelsmith`` and for spark-submit."""

from panelsmith.cli import main

if __name__ == "__main__":
    main()
