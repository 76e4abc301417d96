"""Generate a small, seeded dataset with many nulls, duplicates and edge cases.

All data is synthetic, including the malformed timestamps and responses.
"""

import json
from datetime import date, timedelta
from random import Random

from tests.support import (
    lines,
    make_march_timestamp,
    movie,
    make_play_row,
    make_push_row,
)

NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"

TITLES = [
    "Alpha",
    f" Alpha{NBSP}",
    "alpha",
    "",
    'Say "hi", then \\ go',
    "two\nlines",
    "#first",
    "가을 밤",
    "\N{FULLWIDTH LATIN CAPITAL LETTER Z}",
    "\N{CRESCENT MOON}",
    "Caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "Cafe\N{COMBINING ACUTE ACCENT}",
]
NAMES = [
    "Ann",
    "ann",
    "B*b ~ Jr.",
    "-",
    "김 민",
    'O"Neil',
    "A&B=C",
    *(f"P{n}" for n in range(22)),
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2026-02-30-01",
    "2026-03-01-24",
    "2026-03-01-05\n",
    "2026-3-1-5",
    "n/a",
]
EXTREME_TIMESTAMPS = [
    "0001-01-01-00",
    "1582-10-10-01",
    "1969-12-31-10",
    "9999-12-30-23",
]
BIRTH_DATES = [
    None,
    date(1, 1, 1),
    date(1900, 1, 1),
    date(1996, 2, 29),
    date(2006, 2, 15),
    date(2006, 2, 16),
    date(2006, 3, 15),
    date(2006, 3, 16),
    date(1966, 3, 8),
    date(1976, 3, 1),
    date(1990, 7, 1),
    date(2026, 3, 1),
    date(2027, 2, 28),
    date(2027, 3, 16),
    date(9999, 12, 31),
]
PREMIERES = [
    " 2026-05-11",
    "2026-02-30",
    "0001-01-01",
    "0000-01-01",
    "07월",
    "123월",
    "soon",
    None,
]
RESPONSES = [
    '{"results": [{"profile_path": "\\/a.jpg"}, 7]}',
    ' {"results": [{"known_for": [{"profile_path": "/no.jpg"}], "profile_path": "/b/c.jpg"}]}\n',
    '{"page": 1, "page": 2, "results": [{"profile_path": "/twice.jpg"}]}',
    json.dumps({"results": [{"profile_path": "/김.jpg"}]}),
    '{"results": [{"profile_path": "null"}]}',
    '{"results": [{"profile_path": null}, {"profile_path": "/second.jpg"}]}',
    '{"results": [{"profile_path": ""}]}',
    '{"results": [{"profile_path": 5}]}',
    '{"results": [{"profile_path": ["/list.jpg"]}]}',
    '{"results": [[{"profile_path": "/nested.jpg"}]]}',
    json.dumps({"results": [json.dumps({"profile_path": "/quoted.jpg"})]}),
    '{"results": {"profile_path": "/object.jpg"}}',
    '{"results": []}',
    "{}",
    '{"results": [{"profile_path": "/cut.jpg"}]',
    '{"results": [{"profile_path": "/tail.jpg"}]} busy',
    '{"page": 1}, {"page": 2}',
    '{"page": 1}]',
    "{'results': []}",
    '[{"results": []}]',
    "null",
    "",
    None,
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    pushes = _make_pushes(rng)
    push_ids = [row["push_id"] for row in pushes] + [999]
    return {
        "watch_log": _make_watch_log(rng),
        "code_redirect": _make_redirects(),
        "user_profile": _make_profiles(rng),
        "content_meta": _make_content_meta(rng),
        "feed_pushes": pushes,
        "lineup_rows": [
            row for push_id in push_ids for row in _make_lineup_rows(rng, push_id)
        ],
        "ranking_rows": [
            row for push_id in push_ids for row in _make_ranking_rows(rng, push_id)
        ],
        **_make_sync_tables(rng),
        "image_cache": [
            (name, rng.choice([None, "", "u"])) for name in [*NAMES[::3], " Ann"]
        ],
        "person_search": [
            *((name, 200, response) for name, response in zip(NAMES, RESPONSES)),
            (NAMES[-1], 503, RESPONSES[0]),
            (NAMES[-2], None, RESPONSES[0]),
        ],
    }


def _make_user_ids() -> list[int]:
    return [*range(-70, 70), 2**63 - 1, -(2**63)]


def _make_watch_log(rng: Random) -> list[dict]:
    codes = [f"w{index}" for index in range(len(TITLES) + 4)]
    rows = []
    for _ in range(4000):
        hour = make_march_timestamp(1) + timedelta(
            hours=rng.randrange(-24 * 24, 17 * 24)
        )
        row = make_play_row(
            rng.choice([*_make_user_ids(), None]),
            rng.choice([*codes, "e1", "e2", "e3", "e4", "hop1", "clip", None]),
            hour,
            delay_hours=rng.choice([1, 1, 1, 2, 0, -1, 30, 72, 72.001, 200]),
            media_type=rng.choice(
                ["MOVIE", "EPISODE", "CHANNEL"] * 6 + ["movie", "CLIP", None]
            ),
            related_media_code=rng.choice([*codes, "w0", "w0", None]),
            log_type_cnt=rng.choice(
                [{"01": 2**62}] * 20 + [None, {}, {"01": 0}, {"01": None}]
            ),
        )
        if rng.random() < 0.03:
            row["utc_time"] = rng.choice(INVALID_TIMESTAMPS + EXTREME_TIMESTAMPS)
        rows.append(row)
    return rows + rng.sample(rows, 200)


def _make_redirects() -> list[tuple]:
    chain = [(f"hop{step}", f"hop{step + 1}") for step in range(1, 10)]
    cycles = [("self", "self"), ("a", "b"), ("b", "a"), ("into", "a")]
    conflicts = [
        ("e1", "w1"),
        ("e1", "w1"),
        ("e1", "w2"),
        ("e2", None),
        ("e2", "w15"),
        ("e3", None),
    ]
    return [*chain, *cycles, *conflicts, ("w3", "w4"), (None, "w5"), (None, None)]


def _make_profiles(rng: Random) -> list[tuple]:
    genders = ["F", "M"] * 4 + [None, "f", "", "알 수 없음", "F1"]
    users = [
        *rng.sample(_make_user_ids(), 120),
        *rng.choices(_make_user_ids(), k=40),
        None,
    ]
    return [(user, rng.choice(BIRTH_DATES), rng.choice(genders)) for user in users]


def _make_content_meta(rng: Random) -> list[dict]:
    def make_content_row(code: str | None, title: str) -> dict:
        return movie(
            code,
            title,
            genre=rng.choice([None, "", "Drama", "Home, Garden"]),
            sub_genres=rng.choice([None, "", "a/b", f"b #{WIDE_SPACE}A||c, d", "/"]),
            casting=[*rng.sample(NAMES, 6), None, " ", f"Ann|{NBSP}P1"],
        )

    rows = [make_content_row(f"w{index}", title) for index, title in enumerate(TITLES)]
    return [
        *rows,
        rows[0],
        {**rows[1], "genre": "Other", "casting": None},
        make_content_row("w2", TITLES[5]),
        make_content_row(None, TITLES[0]),
        {
            **make_content_row("w12", "ignored"),
            "media_type": "PROGRAM",
            "program_title": TITLES[0],
        },
        {"media_code": "w13", "media_type": "PROGRAM"},
        movie("clip", media_type="CLIP"),
        movie("unwatched", casting=[]),
    ]


def _make_pushes(rng: Random) -> list[dict]:
    def make_setting(key: str | None, value: str | None) -> dict:
        return {"setting_key": key, "setting_value": value}

    settings_variants = [
        None,
        [],
        [
            make_setting("updated_at", "old"),
            None,
            make_setting(None, "x"),
            make_setting("updated_at", " new "),
        ],
        [
            make_setting("updated_at", "old"),
            make_setting("updated_at", None),
            make_setting("Updated_At", "x"),
        ],
    ]
    rows = [
        make_push_row(
            push_id,
            push_id % 8,
            rng.randint(1, 4),
            settings=rng.choice(settings_variants),
        )
        for push_id in range(48)
    ]
    rows[0]["lineup_header"] = rows[1]["ranking_header"] = None
    rows[2]["lineup_header"] = [
        f"{BOM} Status",
        "TITLE\t",
        None,
        "genre",
        "poster_url",
        "memo",
    ]
    rows[3]["lineup_header"] = ["title", "poster url"]
    return rows


def _make_lineup_rows(rng: Random, push_id: int) -> list[dict]:
    def make_lineup_row(index: int) -> dict:
        posters = [
            f"https://img.primary.example/P{index}.jpg?v=1",
            f" HTTP://IMG.partner.example/p{index}.WEBP ",
            f"https://img.primary.example.other.test/P{index}.png",
            f"https://img.primary.example/P9{index}.jpg",
            f"https://img.primary.example/P{index}.jpeg",
            None,
        ]
        return {
            "title": TITLES[index],
            "status": rng.choice(["onair", "ONAIR", "", None, " Soon "] * 12 + [" "]),
            "cast_names": rng.choice(
                [None, "", "Ann, ann|Ann", f"P1,,{WIDE_SPACE}P2 , -"]
            ),
            "premiere": rng.choice(PREMIERES),
            "episodes": rng.choice(
                [f"{NBSP}012", "3", "-1", "2147483648", "１２", "", None]
            ),
            "poster_url": rng.choice(posters),
            "synopsis": rng.choice([None, 'a\t"b"\\\r\n/\N{LINE SEPARATOR}']),
            "platform": rng.choice(["t", " tw ", "T", None]),
            "special_url": rng.choice([None, " ", " https://offers.example/1 "]),
            "is_original": rng.choice(["1", " YES ", "2", None]),
        }

    title_indices = rng.sample(range(len(TITLES)), rng.choice([0, 4, 5, 6, 6, 7, 7, 8]))
    return lines(
        push_id,
        *map(make_lineup_row, title_indices),
        {"title": rng.choice([None, NBSP])},
    )


def _make_ranking_rows(rng: Random, push_id: int) -> list[dict]:
    ranks = [
        "1",
        " 2",
        "3위",
        "4.9",
        "+5",
        "-3",
        "50",
        "51",
        "new",
        "99999999999",
        "",
        None,
    ]
    segments = [("", None), ("F", "20"), ("M", "60"), ("여성", "10대")]
    if rng.random() < 0.15:
        segments.append(rng.choice([("f", ""), ("M", "70"), ("MF", "")]))
    rows = [
        {
            "gender": gender,
            "age": age,
            "rank_text": rank,
            "title": rng.choice(TITLES),
            "main_genre": rng.choice([None, "", "Drama"]),
            "sub_genre": rng.choice([None, "", " "]),
        }
        for gender, age in segments
        for rank in rng.sample(ranks, 3)
    ]
    return lines(push_id, *rows)


def _make_sync_tables(rng: Random) -> dict[str, list]:
    catalog, ranking, state = [], [], []
    for site_id in range(1, 10):
        for slug in rng.sample([f"p{index}" for index in range(14)], 8):
            catalog.append(
                {
                    "item_id": f"c{len(catalog)}",
                    "site_id": site_id,
                    "slug": slug,
                    "title": rng.choice([*TITLES, None]),
                    "status": rng.choice(["onair", "soon", "soon", "Soon", None]),
                    "cast_names": rng.choice([None, "P3, Ann|P3 ,,-"]),
                    "premiere": rng.choice([None, date(2026, 7, 1)]),
                    "premiere_month": rng.choice([None, "", "7월"]),
                    "sort_order": rng.choice([None, 1, 2]),
                    "episodes": 99,
                    "poster": "kept",
                    "editor_note": "by hand",
                }
            )
        for slug in ["mf-all-01", "mf-all-02", "f-20-03", "by-hand"]:
            labels = "남녀 전체", rng.choice(["전체 연령", "전체 연령", None])
            rank_no = rng.choice([None, 1, 7])
            ranking.append(
                (f"r{len(ranking)}", site_id, slug, None, *labels, rank_no, "Old")
            )
        for feed, slug in [
            ("lineup", "p1"),
            ("lineup", "gone"),
            ("ranking", "mf-all-01"),
        ]:
            version = rng.choice(["lineup-v3", "ranking-v2", None])
            state.append(
                (site_id, feed, slug, "0" * 16, version, make_march_timestamp(1))
            )
    return {"catalog_target": catalog, "ranking_target": ranking, "sync_state": state}
