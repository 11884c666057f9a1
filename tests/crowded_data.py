"""Generate a synthetic edge-case dataset, including malformed messages.

Values are sampled from very small pools and timestamps are aligned with the jobs' thresholds,
so ties, duplicate keys and exact boundary values are common.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

from newsgauge.sources.inputs import TABLES, input_path
from tests.builders import (
    SECONDS_PER_DAY,
    at,
    to_epoch_seconds,
    append_parquet_file,
    make_listing,
    make_post,
    make_raw_record,
)

NAN, INFINITY = float("nan"), float("inf")
WORDS = "rates held bank cuts vote storm hits coast cure shock Cure é ジフ 42 war talks".split()
SUBREDDITS = ["news", "news", "news", "politics", "business", "News", "news ", "", None]
AUTHORS = [
    "bot",
    "bot",
    "bot",
    "ann",
    "Ann",
    "bo",
    "cy",
    "di",
    "ed",
    "é",
    "𝒜",
    "ｚ",
    "",
    "None",
    None,
]
SCORES = [
    -1.0,
    -1.0,
    None,
    0.0,
    0.1,
    0.5,
    0.85,
    0.85,
    0.9,
    0.97,
    1.0,
    1e-30,
    NAN,
    1.5,
    -0.5,
]
EDGE_CASE_URLS = [
    None,
    "",
    "/r/news/x",
    "not a url",
    "https:///lost",
    "http://www.",
    "ftp://a.example/x",
    "HTTPS://WWW.A.example:8080/x/?q=1#top",
    "http://m.a.example/x//",
    "https://www.m.a.example?x",
]
EDGE_CASE_TITLES = [
    None,
    "",
    "?!",
    "🔥",
    "é cure",
    " Rates HELD!! ",
    "held rates",
    "rates rates held",
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"null",
    b"[]",
    b"plain",
    b"\xff\xfe",
    b'{"id": "p1", "title": "cut',
    b"{}",
]
EDGE_CASE_FIELDS = [
    {"id": None},
    {"id": 7},
    {"id": ""},
    {"created_utc": "1762000000"},
    {"created_utc": NAN},
    {"created_utc": -1},
    {"created_utc": 0},
    {"created_utc": 253402300800},
    {"upvotes": 2**31},
    {"upvotes": "many"},
    {"is_self": "yes"},
    {"media": {"id": "inner"}, "awards": [1], 'say "hi" ': None},
]


def write_edge_case_data(data_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    posts = _generate_posts(rng)
    records = _records(rng, posts)
    tables = {
        "posts": posts,
        "post_messages": records,
        "listings": _generate_listings(rng, posts),
        "model_outputs": _generate_outputs(rng, posts),
        "archive_posts": _generate_archive(rng, posts),
        "fact_checks": [
            {
                "post_id": f"p{i}",
                "verdict": rng.choice(["Fake", "True", "True", "fake", None]),
            }
            for i in rng.sample(range(500), 200)
        ],
        "model_tokens": [
            {
                "token": word,
                "token_id": 4 + i,
                "weight_true": rng.randint(-8, 8) / 8,
                "weight_fake": rng.randint(-8, 12) / 8,
                "embedding": [rng.uniform(-1, 1) for _ in range(16)],
            }
            for i, word in enumerate(WORDS[:-2])
        ],
        "model_units": [
            {
                "unit_id": i,
                "bias": rng.uniform(-1, 1),
                "in_weights": [rng.uniform(-1, 1) for _ in range(16)],
                "out_true": rng.uniform(-2, 2),
                "out_fake": rng.uniform(-2, 2),
            }
            for i in range(3)
        ],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        for file_rows in (rows[::2], rows[1::2]):
            append_parquet_file(
                Path(input_path(data_dir, name)), file_rows, TABLES[name]
            )
    return str(data_dir)


def _generate_time_offset(rng) -> int:
    day = rng.choice([-9, -1, 0, 0, 1, 1, 2, 3, 8, 8])
    return (
        day * SECONDS_PER_DAY
        + rng.choice([0, 0, 600, 1200, 1800, 3600, 6 * 3600])
        + rng.choice([-1, 0, 0, 1])
    )


def _generate_content(rng) -> dict:
    headline = " ".join(rng.sample(WORDS, rng.randint(1, 9)))
    url = f"https://{rng.choice('aabcdefgh')}.example/{rng.choice('xxy')}"
    long_body = " ".join(rng.choices(WORDS, k=rng.choice([505, 509, 1100])))
    titles = [
        "rates held",
        rng.choice(WORDS),
        headline,
        headline,
        rng.choice(EDGE_CASE_TITLES),
    ]
    return {
        "title": rng.choice(titles),
        "text": (
            long_body
            if rng.random() < 0.03
            else rng.choice([None, "", "", 'a "cure"\\\n\tshock'])
        ),
        "subreddit": rng.choice(SUBREDDITS),
        "author": rng.choice(AUTHORS),
        "upvotes": rng.choice([None, -3, 0, 1, 1, 7, 70_000, 2**31 - 1]),
        "url": rng.choice(
            ["https://a.example/x", url, url, url, rng.choice(EDGE_CASE_URLS)]
        ),
        "is_self": rng.choice([False] * 6 + [True, None]),
    }


def _generate_posts(rng) -> list[dict]:
    rows_by_key = {}
    for i in range(450):
        seconds = _generate_time_offset(rng)
        row = make_post(
            f"p{i if i < 430 else rng.randrange(20)}", seconds, **_generate_content(rng)
        )
        row["prob_fake"] = rng.choice([*SCORES, rng.random(), rng.random()])
        row["prediction"] = rng.choice(["Fake", "True", None])
        row["last_checked"] = rng.choice(
            [
                None,
                *[at(seconds + delay) for delay in (-1, 0, 0.5, 600, SECONDS_PER_DAY)],
            ]
        )
        if rng.random() < 0.06:
            row.update(author=None, upvotes=None, url=None, is_self=None)
        copies = [row]
        while rng.random() < (0.06 if len(copies) == 1 else 0.5):
            next_day = copies[-1]["post_date"] + timedelta(days=1)
            overrides = {
                "title": None,
                "post_date": next_day,
                "prob_fake": rng.choice(SCORES),
            }
            copies.append(
                make_post(
                    row["post_id"],
                    seconds,
                    **overrides,
                    last_checked=at(seconds + SECONDS_PER_DAY),
                )
            )
        rows_by_key.update(
            {(copy["post_date"], seconds, copy["post_id"]): copy for copy in copies}
        )
    return list(rows_by_key.values())


def _records(rng, posts: list[dict]) -> list[dict]:
    rows = []
    offsets = [0, 65_500, 2**32]
    for _ in range(400):
        post = rng.choice(posts[:200])
        fields = {**_generate_content(rng), "id": post["post_id"]}
        fields["created_utc"] = rng.choice(
            [post["post_time"].timestamp()] * 3
            + [to_epoch_seconds(_generate_time_offset(rng))]
        )
        fields["created_utc"] += rng.choice([0, 0.9])
        if rng.random() < 0.5:
            fields.update(
                {name: post.get(name) for name in ("title", "text", "subreddit")}
            )
        if rng.random() < 0.2:
            fields.update(rng.choice(EDGE_CASE_FIELDS))
        payload = json.dumps(fields, ensure_ascii=rng.random() < 0.5).encode()
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] += rng.choice([1, 1, 2, 40_000])
        if rng.random() < 0.08:
            payload = rng.choice(MALFORMED_PAYLOADS)
        rows.append(
            make_raw_record(
                offsets[partition], payload, _generate_time_offset(rng), partition
            )
        )
    return rows + rng.sample(rows, 40)


def _generate_listings(rng, posts: list[dict]) -> list[dict]:
    rows = []
    for poll_seq in rng.sample(range(10_000), 40):
        subreddit = rng.choice(SUBREDDITS[:-1])
        id_range = rng.choice([range(12), range(40), range(400, 460)])
        for i in rng.sample(id_range, rng.choice([1, 3, 12])):
            post = posts[i % len(posts)]
            row = make_listing(
                poll_seq, f"p{i}", subreddit=subreddit, url=post.get("url")
            )
            row.update(
                title=rng.choice([post["title"]] * 4 + ["edited", None]),
                selftext=post.get("text"),
                author=rng.choice(["ann"] * 6 + [None]),
                score=rng.choice([None, -1, 5, 9]),
                created_utc=rng.choice(
                    [to_epoch_seconds(i % 7 + 0.5)] * 6 + [None, NAN, -5.0, INFINITY]
                ),
            )
            rows.append(row)
    return rows + rng.sample(rows, 30)


def _generate_outputs(rng, posts: list[dict]) -> list[dict]:
    edge_case_logits = [
        None,
        [],
        [1.0],
        [0.0, NAN],
        [INFINITY, 0.0],
        [None, 1.0],
        [1000.0, 999.0, 1000.0],
    ]
    rows = []
    for i in range(300):
        post = rng.choice(posts[:120])
        time = post["post_time"]
        unpadded_time = f"{time.year}-{time.month}-{time.day} {time.hour}:{time.minute}:{time.second}"
        edge_case_times = [
            None,
            "NaT",
            "2025-11-31 00:00:00",
            f"{time:%Y-%m-%dT%H:%M:%S}",
            f"{unpadded_time}.0",
        ]
        rows.append(
            {
                "output_id": 2**33 + i,
                "post_id": rng.choice([post["post_id"]] * 9 + [None, "unknown"]),
                "post_date": rng.choice([post["post_date"]] * 9 + [None, at(0).date()]),
                "post_time": rng.choice(
                    [
                        f"{time:%Y-%m-%d %H:%M:%S}",
                        unpadded_time,
                        rng.choice(edge_case_times),
                    ]
                ),
                "logits": rng.choice(
                    [
                        [0.0, rng.uniform(-4, 4)],
                        [-3e38, 3e38],
                        rng.choice(edge_case_logits),
                    ]
                ),
                "scored_at": at(_generate_time_offset(rng) + rng.choice([0, 0.0005])),
            }
        )
    return rows + rng.sample(rows, 20)


def _generate_archive(rng, posts: list[dict]) -> list[dict]:
    rows = []
    for load_seq in range(80):
        post = rng.choice(posts[:40])
        time = post["post_time"] + timedelta(seconds=rng.choice([0, 0.7, 1]))
        rows.append(
            {
                **_generate_content(rng),
                "load_seq": load_seq,
                "post_id": rng.choice([post["post_id"]] * 9 + [None]),
                "post_time": rng.choice(
                    [time] * 9 + [None, at(-to_epoch_seconds(0) - 0.5)]
                ),
            }
        )
    return rows
