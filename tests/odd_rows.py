"""Edge-case rows for every rule. All rows, including their corrupted text, are synthetic test data."""

from datetime import datetime, timedelta

NAN, INF = float("nan"), float("inf")
MAX_ID, MIN_ID = 2**63 - 1, -(2**63)
# Higher than any ID in the sample tables.
FIRST_ID = 7 * 10**17


def book(
    isbn,
    title,
    author="Ada Reed",
    year="2001",
    publisher="North Press",
    covers=("s", "m", "l"),
):
    return (isbn, title, author, year, publisher, *covers)


def make_trip(
    trip_id, pickup, fare=20.0, month="2024-01", zone=7, miles=2.0, minutes=10, tip=0.0
):
    dropoff = (
        None
        if pickup is None or minutes is None
        else pickup + timedelta(minutes=minutes)
    )
    charges = (fare, 0.0, 0.5, tip, 0.0, 1.0, fare, None, None)
    return (trip_id, month, 1, pickup, dropoff, 1, miles, 1, "N", zone, 8, 1, *charges)


BOOKS = [
    (None,) * 8,
    ("",) * 8,
    book(" \t", "\n "),
    book(
        "0-306-40615-2",
        'Fused Tale\\";Bo Lind"',
        "2003",
        "South Press",
        "s",
        ("m", "l", None),
    ),
    book("0306406152", 'Thrice";Cut";Again', "1999", None, None, (None, None, None)),
    book("030640615 2", '";', "2020", ""),
    book("080442957x", "No Delimiter", "1984"),
    book("080442957X", None, "1984"),
    book("080442957X", 'Odd";Title', None),
    book("080442957X", 'Odd";Title', None),
    book("080442957X", '"\\"', "1984\n"),
    book("0306406153", "Other Digits", "١٩٨٤", "٢٠٠١"),
    book(
        "odd-1",
        "CafÃ© &amp;amp; Tea/Cake Ã?Â©tÃ?Â© mÃ?Â¨re crÃ¨me SÃO perí²",
        "RenÃ© Ã?Â§a",
        " +2005\t",
    ),
    book(
        "odd-2",
        ' Two\r\n  Lines,\x0b "Quoted"\xa0 ',
        " ada  REED. ",
        "1999.0",
        "A &amp; B/C",
    ),
    book("odd-3", "ends in a backslash\\", 'Ada "Reed"', "99999999999", "#hash"),
    book("odd-4", "Ã\x83Â\x83Ã\x82Â© â\x80\x99 À\x80 í\xa0\x80", ".", "-0"),
    book("odd-5", "long title " * 3000, "\ufffd", "-2147483648", "Tie Press"),
    book("odd-6", "📘", "📘", "2147483647", "Tie Press"),
    # Three works linked transitively by two duplicate ISBNs.
    book("chain-1", "First Work"),
    book("chain-2", "first  work!", "ADA REED"),
    book("chain-2", "Second Work"),
    book("chain-3", "Second work"),
    book("chain-3", "Third Work"),
    book("chain-0", "Third-Work"),
]

_LOCATIONS = [
    None,
    "",
    ", ",
    ",, ,, ,",
    " nyc, ny , usa",
    "NYC,NY,USA",
    "stoke-on-trent, n/a, uk",
    "biel/bienne, N/A, u.a.e",
    "o'fallon,\tmissouri\n, eu, usa, ",
    'évora, "alentejo\\", португалия',
    "far " * 2000 + ", a, b",
]
_AGES = [None, NAN, INF, -INF, -0.5, 4.99, 5.0, 100.9, 101.0, 2147483647.5, 3e9]
USERS = [
    *[
        (FIRST_ID + i, location, age)
        for i, (location, age) in enumerate(zip(_LOCATIONS, _AGES, strict=True))
    ],
    (MAX_ID, "nyc, ny", 30.0),
    (MIN_ID, "nyc, ny, usa", -0.0),
]

RATINGS = [
    (None, None, None),
    (None, "odd-1", 9),
    (FIRST_ID, None, 9),
    *[(FIRST_ID, "odd-1", rating) for rating in (None, -1, 0, 3, 3, 9, 11)],
    *[
        (user_id, isbn, 8)
        for user_id in (MAX_ID, MIN_ID, -7)
        for isbn in ("", "📘", "\ufffd", "odd-1", "080442957X")
    ],
    (FIRST_ID + 1, "0-8044-2957-x", 0),
    (FIRST_ID + 1, " 080442957X\n", 10),
    (FIRST_ID + 1, '"a,\nb"', 2**31 - 1),
]

_NOON = datetime(2024, 1, 15, 12)
TRIPS = [
    *[
        make_trip(FIRST_ID + i, _NOON, fare)
        for i, fare in enumerate((None, NAN, INF, -INF, -0.0, 10.0, 10.01))
    ],
    *[make_trip(FIRST_ID + 10, None, 5000.0, zone=None)] * 3,
    *[make_trip(FIRST_ID + 11, datetime(1970, 1, 1), 5000.0)] * 120,
    make_trip(
        FIRST_ID + 12, datetime(2262, 12, 31, 23, 59, 59, 999999), miles=NAN, tip=INF
    ),
    make_trip(
        FIRST_ID + 13,
        datetime(2024, 3, 10, 2, 30),
        month="2024-03",
        zone=None,
        minutes=0,
    ),
    make_trip(FIRST_ID + 14, _NOON, month="", miles=None, minutes=None),
    make_trip(FIRST_ID + 15, _NOON, month="2024-01/b=1", miles=-0.0, minutes=-5),
    make_trip(MAX_ID, _NOON, zone=MAX_ID),
    make_trip(MIN_ID, _NOON, zone=MIN_ID),
]

_JUST_AFTER_NOON = _NOON + timedelta(microseconds=1)
BOOK_UPDATES = [
    *[(FIRST_ID + i, _NOON, *row) for i, row in enumerate(BOOKS[:14])],
    *[(FIRST_ID + 50, None, *book("odd-6", "No Time"))] * 2,
    (FIRST_ID + 51, _JUST_AFTER_NOON, *book("odd-new", "Changed Last", None)),
    (FIRST_ID + 52, _NOON, *book("odd-new", "Arrived Last")),
    (FIRST_ID + 53, None, *book("odd-new", "No Time")),
    (FIRST_ID + 54, _NOON, *book("chain-2", "Second Work", "ADA REED")),
]
USER_UPDATES = [
    (FIRST_ID, _NOON, None, "nowhere", 1.0),
    (FIRST_ID + 1, None, MAX_ID, "no time", NAN),
    *[(FIRST_ID + 2, _NOON, FIRST_ID, "a, b, c", 1.0)] * 2,
    (FIRST_ID + 3, _NOON, FIRST_ID, None, None),
    (FIRST_ID + 4, _JUST_AFTER_NOON, FIRST_ID, "", 3e9),
    *[
        (FIRST_ID + 10 + i, _NOON + timedelta(minutes=25 * i), -7, location, 20.0)
        for i, location in enumerate(
            [None, None, "a", "a", "a", "a", "a", "a", "b", "a", None, "b", "b"]
        )
    ],
]

_USERS_HEADER = "User-ID,Location,Age"
_BOOKS_HEADER = "ISBN,Book-Title,Book-Author,Year-Of-Publication,Publisher,Image-URL-S,Image-URL-M,Image-URL-L"
_LARGE_MULTILINE_FIELD = 'line, ""quoted""\n' * 3000
_FILES = [
    ("Users.csv", _USERS_HEADER),
    ("Users.csv", _USERS_HEADER),
    ("Ratings.csv", _USERS_HEADER),
    ("Users.csv", ""),
    (
        "Users.csv",
        f'\r\n{_USERS_HEADER}\r\n\r\n+1,"a,\r\n\r\n""b""",1e2\r\n"2","",NaN\r\n,,\r\n3,x\r\n4,x,5,\r\n 5,x,1',
    ),
    (
        "Users.csv",
        f'{_USERS_HEADER}\n9223372036854775808,x,1\n-9223372036854775808, x\\,5.\n6,x,.5\n""\n \n',
    ),
    (
        "Books.csv",
        f'{_BOOKS_HEADER}\n007,"{_LARGE_MULTILINE_FIELD}",a\\,"",,,,\n1\n1,2,3,4,5,6,7,8,9\n',
    ),
    ("Books.csv.tmp", f'{_BOOKS_HEADER}\n1,"cut off'),
    ("books.csv", f"{_BOOKS_HEADER}\n1,2,3,4,5,6,7,8\n"),
]
FILES = [(FIRST_ID + i, name, _NOON, body) for i, (name, body) in enumerate(_FILES)]

# The end of the large file, split into one character per block to put a block boundary at every offset.
CATALOG_BLOCKS = list(
    enumerate(
        '\r\nodd,"a ""b"",\r\n\r",,"",5\r\n\r\n\nshort\n1,2,3,4,5,6,7,8,long', FIRST_ID
    )
)

EDGE_CASE_ROWS = {
    "catalog_blocks": CATALOG_BLOCKS,
    "raw_books": BOOKS,
    "raw_users": USERS,
    "raw_ratings": RATINGS,
    "taxi_trips": TRIPS,
    "book_updates": BOOK_UPDATES,
    "user_updates": USER_UPDATES,
    "landed_files": FILES,
}
