"""Shared SQL fragments for the reference queries that the tests run with DuckDB."""

# DuckDB expression reading day-month-year text under the lenient date rule; {x} is the text.
DMY_DATE_SQL = r"""(CASE WHEN regexp_matches({x}, '^(\d{{1,2}})-([A-Za-z]+|\d{{1,2}})-(\d{{4}}|\d{{2}})$') THEN try(make_date(
    CASE WHEN length(regexp_extract({x}, '^(\d{{1,2}})-([A-Za-z]+|\d{{1,2}})-(\d{{4}}|\d{{2}})$', 3)) = 2
         THEN 2000 + CAST(regexp_extract({x}, '^(\d{{1,2}})-([A-Za-z]+|\d{{1,2}})-(\d{{4}}|\d{{2}})$', 3) AS BIGINT)
         ELSE CAST(regexp_extract({x}, '^(\d{{1,2}})-([A-Za-z]+|\d{{1,2}})-(\d{{4}}|\d{{2}})$', 3) AS BIGINT) END,
    CASE lower(regexp_extract({x}, '^(\d{{1,2}})-([A-Za-z]+|\d{{1,2}})-(\d{{4}}|\d{{2}})$', 2))
         WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4 WHEN 'may' THEN 5 WHEN 'jun' THEN 6
         WHEN 'jul' THEN 7 WHEN 'aug' THEN 8 WHEN 'sep' THEN 9 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dec' THEN 12
         WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'june' THEN 6
         WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10
         WHEN 'november' THEN 11 WHEN 'december' THEN 12
         ELSE CASE WHEN regexp_matches(regexp_extract({x}, '^(\d{{1,2}})-([A-Za-z]+|\d{{1,2}})-(\d{{4}}|\d{{2}})$', 2), '^\d+$')
                   THEN CAST(regexp_extract({x}, '^(\d{{1,2}})-([A-Za-z]+|\d{{1,2}})-(\d{{4}}|\d{{2}})$', 2) AS BIGINT) END END,
    CAST(regexp_extract({x}, '^(\d{{1,2}})-([A-Za-z]+|\d{{1,2}})-(\d{{4}}|\d{{2}})$', 1) AS BIGINT))) END)"""


def dmy_date_sql(column: str) -> str:
    """The lenient date rule applied to ``column``, as DuckDB SQL."""
    return DMY_DATE_SQL.format(x=column)
