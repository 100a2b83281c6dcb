"""Small test datasets. All titles, lines and ratings are synthetic, including malformed ones."""

from __future__ import annotations

import math
import random
from datetime import UTC, datetime

YEAR_SECONDS = 365 * 86_400
START = 1_420_070_400

EDGE_CASE_TITLES = [
    None,
    "",
    "Twin (1995)",
    "Twin (1995)",
    "twin (1995)",
    "\N{NO-BREAK SPACE}Padded (2001)\t",
    "Roomy ( 1984 )",
    "Tight(1999)",
    "Series (2005-2007)",
    "Blank ()",
    "Huge (198603141200)",
    "Upcoming (2019)",
    '"Quoted" (Other) (2003)',
    "Two\nLines (1977)",
]
EDGE_CASE_GENRES = [
    None,
    "",
    "(no genres listed)",
    "Noir",
    "Neo-Noir",
    " Noir|noir",
    "Noir||Farce|Noir|",
    "Farce|Noir",
    "Kids (6+)|Farce",
    "\N{CLAPPER BOARD}|\N{FULLWIDTH LATIN CAPITAL LETTER A}",
]
EDGE_CASE_RATINGS = [None, math.nan, math.inf, -math.inf, -1.0, 0.0, 2.25, 3.7, 7.0]
MALFORMED_RATING_LINES = [
    "",
    "   ",
    "user_id::movie_id::rating::ts",
    "1::2::3",
    "1::2::3::4::",
    "1:::2::3::4",
    "1,2,3,4",
    "-1::2::3::4",
    "1234567890123456789::2::3::4",
    "1::2::NA::4",
    "1::2::3,5::4",
    "1::2::3.::4",
    "1::2::3.7::4",
    "1::2::5.5::4",
    "1::2::3::1420070400000",
    "1::2::3::\N{ARABIC-INDIC DIGIT FOUR}",
    '"1"::2::3::4',
    "1::2::3::4\t",
]
EDGE_CASE_MOVIE_LINES = [
    "",
    "movie_id::title::genres",
    "3",
    " 004 ::Again (2002)",
    "5::A::B (1999)::C",
    "m6::Lettered (2000)::Noir",
    '900::"Fresh", The (2020)::Noir',
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Build all six tables with edge cases, user and movie skew, and one heavily duplicated row."""
    rng = random.Random(seed)
    movie_ids = [*range(1, 60), 5_000_000_001]
    rated_ids = movie_ids[:-2]
    user_ids = [*range(1, 80), 6_000_000_001]
    titles = EDGE_CASE_TITLES + [
        f"Film {n} ({1930 + 2 * n})" for n in range(len(movie_ids))
    ]
    movies = [
        (id_, title, rng.choice(EDGE_CASE_GENRES))
        for id_, title in zip(movie_ids, titles)
    ]

    def make_rating(year_offset: int, n_years: int) -> tuple:
        user = rng.choices(
            [1, rng.choice(user_ids), rng.randrange(100, 900)], [30, 62, 8]
        )[0]
        movie = rng.choices(
            [20, rng.choice(rated_ids), rng.randrange(59, 200)], [30, 67, 3]
        )[0]
        stars = min(max(round(rng.gauss(6 + movie % 3 - user % 3, 2)), 1), 10) / 2
        stars = rng.choice(EDGE_CASE_RATINGS) if rng.random() < 0.04 else stars
        ts = START + year_offset * YEAR_SECONDS + rng.randrange(n_years * YEAR_SECONDS)
        return user, movie, stars, ts

    ratings = [make_rating(0, 4) for _ in range(1500)]
    ratings += [(*row[:3], None) for row in rng.sample(ratings, 30)]
    ratings += [(*row[:2], 1.5, row[3]) for row in rng.sample(ratings, 30)]
    ratings += [(7, 9, 3.0, START + 1)] * 700
    rng.shuffle(ratings)

    exported = [*(make_rating(0, 4) for _ in range(600)), *ratings[:60]]
    lines = ["::".join(map(str, row)) for row in exported]
    lines += [*MALFORMED_RATING_LINES, " 007 :: 12::3.50::1420070400 "]
    movie_lines = [f"{id_}::{title}::{genres}" for id_, title, genres in movies[1:50:2]]
    movie_lines = [
        line for line in movie_lines if "\n" not in line
    ] + EDGE_CASE_MOVIE_LINES

    events = [make_rating(4, 1) for _ in range(300)]
    to_update = ratings[:60] + events[:20]
    events += [
        (user, movie, rng.choice([None, 2.0]), ts)
        for user, movie, _, ts in to_update
        if ts
    ]
    feed = [
        (
            event_id,
            *event,
            to_utc_datetime(event[3] + rng.choice([-5, 1, 172_800, 172_800.25, 10**7])),
        )
        for event_id, event in enumerate(events)
    ]
    requests = [
        (
            request_id,
            rng.choice([user] * 5 + [None]),
            movie,
            rng.choice([ts] * 5 + [None]),
        )
        for request_id, (user, movie, _, ts) in enumerate(
            make_rating(3, 2) for _ in range(200)
        )
    ]
    return {
        "ratings": ratings,
        "movies": movies,
        "rating_lines": [
            (line_id, rng.choice(["a.dat", "007", "b c=d.dat"]), line)
            for line_id, line in enumerate(lines)
        ],
        "movie_lines": list(enumerate(movie_lines)),
        "rating_feed": feed + rng.sample(feed, 40),
        "score_requests": requests,
    }


def make_constant_tables() -> dict[str, list[tuple]]:
    """Build zero-variance tables from duplicates of a single rating for one user and movie."""
    return {
        "ratings": [(1, 1, 3.0, START)] * 25,
        "movies": [(1, "Only (2000)", "Noir")],
        "rating_lines": [
            (line_id, "a.dat", f"1::1::3::{START}") for line_id in range(25)
        ],
        "movie_lines": [(1, "1::Only (2000)::Noir")],
        "rating_feed": [(1, 1, 1, 3.0, START, to_utc_datetime(START))] * 3,
        "score_requests": [(1, 1, 1, START)],
    }


def to_utc_datetime(seconds: float) -> datetime:
    return datetime.fromtimestamp(seconds, UTC)
