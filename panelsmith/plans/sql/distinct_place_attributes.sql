SELECT DISTINCT iso_code, location, continent, population FROM national_rows
