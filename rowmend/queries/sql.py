"""DuckDB SQL fragments shared across the query modules."""

from collections.abc import Iterable, Sequence

from rowmend.functions.mojibake import DEFAULT_RULES, ReplacementRule
from rowmend.sources.tables import BOOKS

WHITESPACE_PATTERN = r"[ \t\n\x0B\f\r]"
BOOK_COLUMNS = ", ".join(BOOKS.columns)


def union_all(statements: Iterable[str]) -> str:
    return " UNION ALL ".join(f"({statement})" for statement in statements)


def four_digits(expr: str) -> str:
    return f"coalesce(regexp_full_match({expr}, '[0-9]{{4}}'), false)"


def blank(expr: str) -> str:
    return f"coalesce(regexp_full_match({expr}, '{WHITESPACE_PATTERN}*'), true)"


def piece(index: int, expr: str = "book_title") -> str:
    return f"""string_split({expr}, '";')[{index}]"""


def fix_encoding(expr: str, rules: Sequence[ReplacementRule] = DEFAULT_RULES) -> str:
    for old, new in rules:
        expr = f"replace({expr}, '{old}', '{new}')"
    return expr


def strip_quotes(expr: str) -> str:
    return f"""replace(replace({expr}, chr(92), ''), '"', '')"""


def collapsed(expr: str) -> str:
    return f"trim(regexp_replace({expr}, '{WHITESPACE_PATTERN}+', ' ', 'g'), ' ')"


def normalized(expr: str) -> str:
    return collapsed(f"replace(replace({strip_quotes(expr)}, '&amp;', '&'), '/', ', ')")


def normalize_alphanumeric(expr: str) -> str:
    return f"lower(regexp_replace({expr}, '[^A-Za-z0-9]', '', 'g'))"


def trim_csv_field(expr: str) -> str:
    return (
        rf"nullif(regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')"
    )


def parse_int(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '{WHITESPACE_PATTERN}*[+-]?[0-9]+{WHITESPACE_PATTERN}*')
                    THEN try_cast(regexp_extract({expr}, '[+-]?[0-9]+') AS INTEGER) END"""


def whole(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN try_cast(trunc({expr}) AS INTEGER) END"


def isbn_key(expr: str) -> str:
    stripped = f"regexp_replace({expr}, '{WHITESPACE_PATTERN}|-', '', 'g')"
    return f"translate({stripped}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"


def title_case(expr: str) -> str:
    words = f"list_transform(string_split({expr}, ' '), lambda w: upper(substr(w, 1, 1)) || lower(substr(w, 2)))"
    return f"CASE WHEN {expr} IS NOT NULL THEN array_to_string({words}, ' ') END"


def location_part(index: int) -> str:
    return f"string_split(location, ', ')[{index}]"


def is_missing_place(expr: str) -> str:
    return f"({expr} IS NULL OR {expr} IN ('', 'n/a', ','))"


def is_acronym(expr: str) -> str:
    return (
        f"{expr} IN ('ny', 'nyc', 'la', 'dc', 'sf', 'usa', 'uk', 'uae', 'eu', 'u.a.e')"
    )


def place(expr: str) -> str:
    title_cased = title_case(f"translate({expr}, '-/', '  ')")
    return f"CASE WHEN {is_missing_place(expr)} THEN 'Unknown' WHEN {is_acronym(expr)} THEN upper({expr}) ELSE {title_cased} END"


def count_if(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def matched_condition_names(conditions: dict[str, str]) -> str:
    cases = ", ".join(
        f"CASE WHEN {condition} THEN '{name}' END"
        for name, condition in conditions.items()
    )
    return f"concat_ws(',', {cases})"


IS_SHIFTED = four_digits("book_author")
HAS_MERGED_FIELDS = """coalesce(contains(book_title, '";'), false)"""
TITLE = f"CASE WHEN {IS_SHIFTED} THEN {piece(1)} ELSE book_title END"
AUTHOR = f"CASE WHEN {IS_SHIFTED} THEN {piece(2)} ELSE book_author END"
YEAR_TEXT = f"CASE WHEN {IS_SHIFTED} THEN book_author ELSE year_of_publication END"
PUBLISHER = f"CASE WHEN {IS_SHIFTED} THEN year_of_publication ELSE publisher END"

# The catalogue as read back from CSV, where empty strings become nulls.
NULL_NORMALIZED_BOOKS = (
    "SELECT "
    + ", ".join(f"nullif({name}, '') AS {name}" for name in BOOKS.columns)
    + " FROM raw_books"
)
TRIMMED_BOOKS = (
    "SELECT "
    + ", ".join(f"{trim_csv_field(name)} AS {name}" for name in BOOKS.columns)
    + " FROM raw_books"
)


def repaired_books(source: str = "raw_books") -> str:
    return f"""
        SELECT isbn, {TITLE} AS title, {AUTHOR} AS author, {YEAR_TEXT} AS year, {PUBLISHER} AS publisher,
               image_url_s AS image_url_small, image_url_m AS image_url_medium,
               CASE WHEN {IS_SHIFTED} THEN image_url_m ELSE image_url_l END AS image_url_large
        FROM {source}"""


def clean_books(source: str) -> str:
    return f"""
        SELECT * REPLACE ({normalized(fix_encoding("title"))} AS title, {parse_int("year")} AS year)
        FROM ({repaired_books(source)})"""


CLEAN_BOOKS = clean_books(f"({NULL_NORMALIZED_BOOKS})")
LOCATION_COLUMNS = f"""{place(location_part(1))} AS city, {place(location_part(2))} AS region,
             {place(location_part(3))} AS country"""
USERS_WITH_LOCATION = f"SELECT *, {LOCATION_COLUMNS} FROM raw_users"
DEDUPLICATED_RATINGS = """
    SELECT user_id, isbn, max(book_rating) AS score FROM raw_ratings
    WHERE user_id IS NOT NULL AND isbn IS NOT NULL AND book_rating BETWEEN 1 AND 10 GROUP BY ALL"""
PICKUP_YEAR_MONTH = """year(tpep_pickup_datetime)::INTEGER AS pickup_year,
                  month(tpep_pickup_datetime)::INTEGER AS pickup_month"""
DISTINCT_TRIPS = f"SELECT DISTINCT *, {PICKUP_YEAR_MONTH} FROM taxi_trips"
FARE_FILTER = "isfinite(fare_amount) AND fare_amount > 10"


def latest_per_key(table: str, key: str) -> str:
    return f"""
        SELECT * FROM {table} WHERE {key} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1"""


# One row per fully uploaded file, with each non-empty line parsed into a list of unquoted fields.
PARSED_FILES = r"""
    SELECT file_id, file_name, body,
           list_transform(
               regexp_extract_all(body, '(?:"[^"]*"|[^"\r\n])+'),
               lambda line: list_transform(
                   regexp_extract_all(',' || line, ',((?:"[^"]*"|[^",])*)', 1),
                   lambda field: CASE WHEN starts_with(field, '"')
                                      THEN replace(substr(field, 2, length(field) - 2), '""', '"')
                                      ELSE field END)) AS lines
    FROM landed_files WHERE file_name IN ('Books.csv', 'Users.csv', 'Ratings.csv')"""
RECORDS = (
    f"SELECT file_id, file_name, unnest(lines[2:]) AS fields FROM ({PARSED_FILES})"
)
DECIMAL = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def is_valid_integer(expr: str, data_type: str) -> str:
    return f"(regexp_full_match({expr}, '[+-]?[0-9]+') AND try_cast({expr} AS {data_type}) IS NOT NULL)"
