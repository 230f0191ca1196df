"""Generate a small edge-case dataset. All data, including the malformed lines, is synthetic."""

import math
import random
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = math.nan, math.inf
USER_IDS = [-7, 0, *range(1, 25), 2**40]
MOVIE_IDS = [-1, *range(1, 20), 2**33]
RATING_VALUES = [0.5, 1, 2, 3, 3.5, 4, 4.5, 5] * 4 + [0, -0.0, -1, NAN, INF, -INF, None]
LONG = pa.int64()
TIME = pa.timestamp("us")
TEXT = pa.string()
VECTOR = pa.list_(pa.float32())

CSV_LINES = [
    "1,2,3.5",
    "1,2,3.5",
    "16777217,9007199254740993,4",
    "-1.9,1.9,-1",
    "9223372036854775807,-9223372036854775808,0",
    "9223372036854775808,1,1",
    "1,-9223372036854775809,1",
    "1.5e3,25E-1,4e-1",
    "+3,.5,5.",
    " 4 , 5 ,  2.5 ",
    '"6","7","1.5"',
    '" 6",7,1.5',
    '"6,7",1.5,2',
    '"6,7,1.5',
    "8,9,2,more,fields," + "," * 30_000,
    "8,9,2,",
    "",
    "   ",
    "\t",
    "8,9",
    ",9,2",
    "8,,2",
    "8,9,",
    ",,",
    "8;9;2",
    "8,9,NaN",
    "8,9,Infinity",
    "8,9,1e999",
    "8,9,2d",
    "0x10,9,2",
    "\t8,9,2",
    "٣,9,2",
    "8,9,2\u2028",
    "#8,9,2",
    "userId,movieId,rating",
]

LOG_LINES = [
    "",
    "1,2",
    "1,2,3,0.5,1,2,3,0.5",
    "1, 2,3,0.5",
    "-1,2,3,0.5",
    "1,2,1234567890123456789,0.5",
    "1,2,999999999999999999,0.01",
    "1,2,3,-Infinity",
    "1,9,3,NaN",
    "1,9,4,Infinity",
    "1,9,5,1e999",
    "007,8,6,7.5E-1",
]


def write_edge_case_tables(output_dir):
    """Write the tables to ``output_dir`` as Parquet and return its path."""
    rng = random.Random(0)
    for table_name, generate_table in {
        "ratings": _generate_ratings,
        "rating_lines": _generate_rating_lines,
        "panel_scores": _generate_panel_scores,
        "plays": _generate_plays,
        "score_requests": _generate_score_requests,
        "user_factors": lambda rng: _factors(rng, [*USER_IDS[:-5], 2**40, 99]),
        "movie_factors": lambda rng: _factors(rng, [*MOVIE_IDS[:-3], 2**33, 99]),
        "restart_factors": _generate_restart_factors,
        "term_counts": _generate_term_counts,
        "trial_logs": _generate_trial_logs,
    }.items():
        pq.write_table(generate_table(rng), output_dir / f"{table_name}.parquet")
    return str(output_dir)


def _table(rows, **column_types):
    return pa.table(list(map(list, zip(*rows))), schema=pa.schema(column_types))


def _sample_skewed(rng, values):
    """Return a hot key a third of the time, null 5% of the time, and otherwise a random value."""
    draw = rng.random()
    return values[2] if draw < 1 / 3 else None if draw > 0.95 else rng.choice(values)


def _random_timestamp(rng):
    return datetime(2025, 5, 20) + timedelta(hours=12 * rng.randrange(80))


def _generate_ratings(rng):
    rows = []
    for _ in range(900):
        received_at = _random_timestamp(rng)
        delay_hours = rng.choice([0, 0, 0, -5, 24, 24.001, 400, None])
        rated_at = (
            None if delay_hours is None else received_at - timedelta(hours=delay_hours)
        )
        rating = rng.choice(RATING_VALUES)
        rows.append(
            (
                _sample_skewed(rng, USER_IDS),
                _sample_skewed(rng, MOVIE_IDS),
                rating,
                rated_at,
                received_at,
            )
        )
    rows += rows[:40] + [rows[0]] * 30 + [(500, 500, 2.0, None, datetime(2025, 6, 24))]
    return _table(
        rows,
        user_id=LONG,
        movie_id=LONG,
        rating=pa.float32(),
        rated_at=TIME,
        received_at=TIME,
    )


def _generate_rating_lines(rng):
    rows = [
        ("a.csv", line_no, line)
        for line_no, line in enumerate(["u,m,r", *CSV_LINES], 1)
    ]
    rows += [
        ("no header.csv", 1, "5,5,5"),
        ("no header.csv", 2, "1,2,3.5"),
        ("", 7, "2,2,2"),
    ]
    return _table(rows, file_name=TEXT, line_no=LONG, line=TEXT)


def _generate_panel_scores(rng):
    boundary_values = [
        2.0**31 - 1,
        2.0**31 - 0.5,
        2.0**31,
        -(2.0**31),
        -(2.0**31) - 1,
        2.0**63,
        1e300,
    ]
    id_values = [
        1.0,
        2.0,
        0.0,
        -0.0,
        -3.0,
        1.5,
        -1.9,
        NAN,
        INF,
        -INF,
        None,
        *boundary_values,
    ]
    rows = [
        (
            entry_id,
            member_no,
            rng.choice(id_values),
            rng.choice([Decimal("7.25"), None]),
            None,
        )
        for entry_id, member_no in enumerate(id_values * 3)
    ]
    double_type = pa.float64()
    decimal_type = pa.decimal128(5, 2)
    return _table(
        rows,
        entry_id=LONG,
        member_no=double_type,
        title_no=double_type,
        score=decimal_type,
        remark=TEXT,
    )


def _generate_plays(rng):
    rows = [
        (
            n,
            _sample_skewed(rng, USER_IDS),
            _sample_skewed(rng, MOVIE_IDS),
            rng.choice([None, _random_timestamp(rng), _random_timestamp(rng)]),
        )
        for n in range(300)
    ]
    rows += rows[:50] + [rows[1]] * 40
    return _table(rows, play_id=LONG, user_id=LONG, movie_id=LONG, played_at=TIME)


def _generate_score_requests(rng):
    rows = [
        (
            n,
            _sample_skewed(rng, USER_IDS),
            _sample_skewed(rng, MOVIE_IDS),
            _random_timestamp(rng),
        )
        for n in range(200)
    ]
    return _table(rows, request_id=LONG, user_id=LONG, movie_id=LONG, requested_at=TIME)


def _vectors(rng, count):
    """Generate vectors, including zero, duplicate, parallel and one-hot ones. Component 4 is always 0."""
    vectors = [
        [max(0, rng.gauss()) * (j != 4) for j in range(10)] for _ in range(count)
    ]
    vectors[3] = [0] * 10
    vectors[4] = vectors[5] = vectors[6] = vectors[7]
    vectors[8] = [2 * weight for weight in vectors[7]]
    vectors[9], vectors[10] = [0] * 9 + [1], [1, 1] + [0] * 8
    return vectors


def _factors(rng, ids):
    return _table(zip(ids, _vectors(rng, len(ids))), id=LONG, features=VECTOR)


def _generate_restart_factors(rng):
    rows = [
        (movie_id, trial, vector)
        for trial in (1, 2, 5)
        for movie_id, vector in zip(MOVIE_IDS, _vectors(rng, len(MOVIE_IDS)))
        if rng.random() < 0.8
    ]
    rows.append((777, 9, [1] * 10))
    return _table(rows, id=LONG, trial=pa.int32(), features=VECTOR)


def _generate_term_counts(rng):
    terms = [
        "",
        "a",
        "the",
        "The",
        "the ",
        "é",
        "e\u0301",
        "語",
        "1",
        '"a,b"',
        "x" * 3000,
    ]
    story_keys = ["", *(f"s/{n}" for n in range(12))]
    rows = [
        (
            _sample_skewed(rng, story_keys),
            _sample_skewed(rng, terms),
            rng.choice([1, 1, 2, 5, 0, -1, None]),
        )
        for _ in range(300)
    ]
    rows += [("s/1", "a", 2**31 - 1)] * 2
    return _table(rows, story_key=TEXT, term=TEXT, freq=pa.int32())


def _generate_trial_logs(rng):
    rows = []
    for log_index, (dataset, algorithm) in enumerate(
        [("a", "HALS"), ("a", "ALS"), ("A ", "ALS")]
    ):
        result_lines = [
            f"{rng.randint(1, 3)},{rng.randint(1, 2)},{ms},{rng.randint(20, 24) / 10 - ms / 10:.1f}"
            for ms in (rng.randint(1, 15) for _ in range(70))
        ]
        rows += [
            (f"log-{log_index}", line_no, dataset, algorithm, 10, line)
            for line_no, line in enumerate(result_lines + LOG_LINES, 1)
        ]
    rank_type = pa.int32()
    return _table(
        rows,
        log_name=TEXT,
        line_no=LONG,
        dataset=TEXT,
        algorithm=TEXT,
        model_rank=rank_type,
        line=TEXT,
    )
