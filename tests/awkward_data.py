"""Handwritten edge-case tables. All names, accounts and malformed documents are fictional."""

import json

from newsloom.schemas import NO_ENTITIES, NO_KEYWORDS
from tests.support import at

LONG_TEXT = " ".join(f"word{n} Ada Quill met Orbix Labs." for n in range(400))
MANY_NAMES = ", ".join(f"Name{n:03d} (PERSON)" for n in range(140))


def author(name, **accounts):
    return {"name": name, "socials": accounts or None}


def record(record_no, item_id, summary="A rocket.", **fields):
    row = {
        "record_no": record_no,
        "feed": "articles",
        "pulled_at": f"2024-03-{record_no % 28 + 1:02d}T06:00:00",
        "id": item_id,
        "title": f"Title {item_id}",
        "url": f"https://news.example/{item_id}",
        "news_site": "Sky Post",
        "summary": summary,
        "published_at": "2024-03-01T06:00:00",
        "updated_at": "2024-03-01T07:00:00",
        **fields,
    }
    for name in ("pulled_at", "published_at", "updated_at"):
        row[name] = at(row[name])
    if "launches" in row:
        row["launches"] = [
            {"launch_id": launch_id, "provider": "p"} for launch_id in row["launches"]
        ]
    if "events" in row:
        row["events"] = [{"event_id": event_id} for event_id in row["events"]] + [None]
    return row


FEED_RECORDS = [
    # One item: an exact duplicate, an updated_at tie, a late stale version, and a null updated_at.
    record(1, 1),
    record(1, 1),
    record(2, 1, "A satellite.", updated_at="2024-03-05T00:00:00", title=None),
    record(
        3, 1, "GPS works.", updated_at="2024-03-05T00:00:00", published_at="2024-02-01"
    ),
    record(26, 1, "He said so.", updated_at="2024-02-01T00:00:00.000001", title=None),
    record(27, 1, None, updated_at=None),
    # The same id in other feeds, an id beyond 32 bits, a negative id, and null ids.
    record(4, 1, "Fuel for the commission.", feed="blogs", news_site="Sky Post "),
    record(5, 1, "Ada Quill flew.", feed="podcasts", launches=["7"]),
    record(6, 2**40, "An AI-based C++ merger.", feed="reports", news_site="Café Wire"),
    record(
        7,
        -3,
        "rockets, c++x and a black  hole",
        news_site="Café Wire",
        published_at=None,
    ),
    record(8, None, "Orbix Labs said.", news_site="Only Without Id"),
    record(9, None, None, news_site=None),
    # A valid version that is superseded by one with a misspelt topic or an unknown site.
    record(10, 10),
    record(24, 10, "A merger.", updated_at="2024-04-01"),
    record(11, 11),
    record(25, 11, news_site="CAFE-wire", updated_at="2024-04-01"),
    # Text: blank, stop words only, non-Latin scripts, Unicode compatibility forms, and too long.
    record(12, 12, " \t\r\n", title="", news_site="", published_at="1970-01-01"),
    record(13, 13, "The a of I", title="ロケット", news_site="宇宙"),
    record(14, 14, "ﬁ ½… Ｒｏｃｋｅｔ 𝐀da Quíll ß “K-37B” x_y 🚀", news_site=None),
    record(15, 15, LONG_TEXT, title="é" * 1025, url="🚀" * 256, news_site="n" * 256),
    record(16, 16, LONG_TEXT + " more", title="t" * 1024 + " ", url="u" * 255),
    record(17, 17, "", title="Same: Headline!", published_at="2024-03-10T02:30:00"),
    record(18, 18, " ", title="same headliné", published_at="2024-03-09T23:00:00"),
    # Entity names: nested, overlapping, repeated, not on a word boundary, and unknown.
    record(
        19,
        19,
        "Lake Vondel and Vondel. Director Ada Quill Labs, _Vondel Vondel9 xVondel",
    ),
    record(
        20,
        20,
        "Bureau of Vondel (Orbix Inc.) Orbix Inc.x .NET a.NET Go Go Go Go Go\nVondel",
    ),
    record(
        21, 21, "Nova Works and Nova Works met The Board. Lake Vondel", news_site=None
    ),
    record(22, 22, "Nova Works and The Board. Lake Vondel", news_site="Café Wire"),
    record(23, 23, "Nova Works and The Board. Lake Vondel"),
    # Duplicate headlines tied for earliest publication, and deliveries at and just past 48 hours.
    record(
        30,
        30,
        title="SAME HEADLINE",
        news_site="Café Wire",
        published_at="2024-03-09T23:00",
    ),
    record(
        31,
        31,
        title="Same headline",
        news_site="Late Echo",
        published_at="2024-03-10T05:00",
    ),
    record(
        32, 32, title="Title 33", news_site="Late Echo", pulled_at="2024-03-03T06:00:00"
    ),
    record(
        33, 33, pulled_at="2024-03-03T07:00:00.000001", published_at="2024-03-01T07:00"
    ),
    # Links: a transitive chain, a launch and an event sharing an id, and a link a revision removes.
    record(40, 40, launches=["a", "a", None], featured=True),
    record(41, 41, launches=["b", "a"], events=[], featured=False),
    record(42, 42, launches=["b"], events=[7], feed="blogs", published_at=None),
    record(43, 39, events=[7, 8], news_site=None),
    record(44, 44, launches=["7", ""]),
    record(45, 45, events=[8]),
    record(46, 45, events=[None]),
    # Authors: spelling variants, empty social accounts, and names that are empty once normalized.
    record(
        50,
        50,
        authors=[author("Zoë Park", x="@old", youtube="z"), author("zoe park", x="@b")],
    ),
    record(
        51,
        51,
        authors=[author(" ZOE PARK ", x="", bluesky="z")],
        updated_at="2024-05-01",
    ),
    record(
        52, 52, authors=[author("Zoe Park", x="@none", linkedin="l")], updated_at=None
    ),
    record(
        53, 53, authors=[None, author(None, x="@n"), author(" 宇 "), author("Solo")]
    ),
    record(54, 54, authors=[]),
]


def item(item_id, **fields):
    return {
        "id": item_id,
        "title": f'Títle "{item_id}"\n🚀',
        "authors": [
            {"name": "Zoë", "socials": {"x": "@z", "other": 1}},
            {"name": None},
        ],
        "url": "https://news.example/" + "p" * 300,
        "image_url": None,
        "news_site": "Sky Post",
        "summary": "Ada Quill saw a rocket in Vondel, then Ada Quill left.",
        "published_at": "2024-03-31T22:30:00-05:30",
        "updated_at": "2024-03-10T02:30:00.123456Z",
        "featured": False,
        "launches": [{"launch_id": "a"}, {}],
        "events": [],
        **fields,
    }


def page(file_id, content, feed="articles", name=None, landed_at="2024-04-01"):
    body = content if isinstance(content, str) else json.dumps(content, indent=4)
    return file_id, feed, name or f"{feed}/{file_id}.json", at(landed_at), body


RAW_PAGES = [
    page(1, [item(1), item(2), item(2, summary="A satellite.")], name="clash.json"),
    page(
        2,
        [item(1, summary=None), item(3, news_site="New Site")],
        landed_at="2024-03-01",
    ),
    page(10, [item(1, summary="The last word."), item(2, updated_at="unknown")]),
    page(
        3, [item("n/a"), item("7"), item(1.5), item(None), item(2**70), item(True), {}]
    ),
    page(
        4,
        [
            item(
                4,
                authors="staff",
                featured="true",
                launches={},
                events="[]",
                tags=["a"],
            )
        ],
    ),
    page(
        5,
        [
            7,
            None,
            "text",
            [item(5)],
            item(6, published_at="2023-13-41T25:61:00Z", featured=1),
        ],
    ),
    page(
        6,
        [
            item(
                2**40,
                summary=LONG_TEXT,
                title="t" * 1030,
                published_at="2024-02-30T00:00:00Z",
            )
        ],
    ),
    page(
        7,
        [
            item(8, summary="A merger."),
            item(9, news_site="Nowhere"),
            {"id": 10, "a.b": {}},
        ],
    ),
    page(
        8,
        [item(11, published_at="2024-01-01T00:15:00+00:30", updated_at=20240101, ID=1)],
    ),
    page(-9, [item(1)], feed="blogs", name="clash.json"),
    page(11, [item(1)], feed="blogs", landed_at="2024-03-01"),
    page(12, [item(1)], feed="_odd feed/é%"),
    page(13, json.dumps([item(20), item(21)], indent=4)[:-30]),
    page(14, json.dumps([item(22)]) + json.dumps([item(23)])),
    page(15, ""),
    page(16, " [] \n"),
    page(17, {"detail": "Slow down.", "id": 24}),
    page(18, "null", feed="reports"),
]

INFO_FILES = [
    (file_id, f"info/{file_id}.json", at("2024-04-01"), body)
    for file_id, body in enumerate(
        [
            json.dumps(
                {
                    "version": "1",
                    "news_sites": ["Sky Post", "New Site", "new site", None],
                }
            ),
            json.dumps(
                {
                    "news_sites": [
                        "",
                        " Sky Post",
                        "New Site",
                        7,
                        ["x"],
                        "🚀" * 255,
                        "ｚ",
                    ]
                }
            ),
            json.dumps({"news_sites": ["n" * 257]}),
            json.dumps({"news_sites": None}),
            json.dumps({"news_sites": "One Name"}),
            json.dumps([{"news_sites": ["In An Array"]}]),
            '{"news_sites": ["Cut Off", ',
            "[]",
        ]
    )
]

DIM_NEWS_SOURCE = [
    (7, "Sky Post"),
    (2, "Sky Post"),
    (3, "Café Wire"),
    (4, None),
    (5, None),
    (9, "宇宙船"),
    (12, "n" * 256),
]

DIM_TOPIC = [
    (1, "Launches"),
    (9, "Launches"),
    (2, "Networks"),
    (3, "Tech"),
    (4, None),
    (8, "Others"),
]


def make_fact_row(
    item_id,
    source_id=2,
    topic_id=1,
    month="2024-03",
    updated="2024-03-01T07:00",
    **text_fields,
):
    text_fields = {
        "title": "T",
        "url": "u",
        "key_words": NO_KEYWORDS,
        "entities": NO_ENTITIES,
        **text_fields,
    }
    return (
        item_id,
        source_id,
        topic_id,
        at(month and f"{month}-10T02:30:00.000001"),
        text_fields["title"],
        text_fields["url"],
        at(updated),
        text_fields["key_words"],
        text_fields["entities"],
    )


ENTITY_PAIR = "Ada Quill (PERSON), Vondel (GPE), Ada Quill (PERSON)"

FACT_ARTICLE = [
    # Duplicate ids: exact copies, padded text, another key for the same site, nulls, and revisions.
    make_fact_row(1),
    make_fact_row(1),
    make_fact_row(1, title="T "),
    make_fact_row(1, source_id=7),
    make_fact_row(1, source_id=None),
    make_fact_row(16, updated=None),
    make_fact_row(17, title=None, entities="Ada Quill (PERSON)"),
    make_fact_row(17, title="", entities="Vondel (GPE)"),
    make_fact_row(18, updated="2025-01-01", topic_id=77, source_id=88),
    make_fact_row(18, updated=None),
    make_fact_row(
        10, topic_id=None, source_id=4, url=None, key_words=None, entities=None
    ),
    make_fact_row(
        52, topic_id=9, source_id=5, month=None, entities=ENTITY_PAIR, key_words="orbit"
    ),
    make_fact_row(
        100,
        topic_id=4,
        source_id=12,
        month="1970-01",
        entities="Lake (LOCATION), (GPE), X(GPE)",
    ),
    # Length limits: trailing padding does not count, and length is measured in code points.
    make_fact_row(101, title="t" * 1024 + "  ", url="🚀" * 255),
    make_fact_row(102, title="t" * 1023 + " x", url="🚀" * 256),
    # Keyword counts that increase month over month, and after a month with no occurrences.
    *(
        make_fact_row(110 + n, month="2023-03", key_words="orbit, Orbit,, fuel , orbit")
        for n in range(3)
    ),
    *(
        make_fact_row(
            120 + n, month="2023-04", key_words="orbit".ljust(1024), topic_id=2
        )
        for n in range(4)
    ),
    *(
        make_fact_row(130 + n, month="2023-06", key_words="orbit, fuel", source_id=3)
        for n in range(3)
    ),
    make_fact_row(140, month="2021-04", entities=MANY_NAMES),
    make_fact_row(141, month="2021-03", entities=f"{MANY_NAMES}, {ENTITY_PAIR}"),
]
FACT_BLOG = [
    make_fact_row(1, source_id=7, entities=ENTITY_PAIR.ljust(1024)),
    make_fact_row(42, updated="2020-01-01"),
]
FACT_REPORT = [
    make_fact_row(2**40, source_id=3, topic_id=3, month="2024-02", key_words="x\ty")
]

TOPIC_RULES = [
    (40, "ai", "Tech"),
    (10, "rocket", "Launches"),
    (11, "mission", "Launches"),
    (20, "satellite", "Networks"),
    (21, "gps", "Networks"),
    (22, "GPS", "Never"),
    (30, "fuel", "Tech"),
    (31, "c++", "Networks"),
    (32, "black hole", "Tech"),
    (33, "it's \\e", "Tech"),
    (50, "merger", "Marketts"),
    (60, "rocket", "Tech"),
]

GAZETTEER = [
    ("Ada Quill", "PERSON"),
    ("Quill Labs", "ORGANIZATION"),
    ("Labs", "ORGANIZATION"),
    ("Orbix Labs", "ORGANIZATION"),
    ("Orbix Inc.", "ORGANIZATION"),
    (".NET", "ORGANIZATION"),
    ("Bureau of Vondel", "ORGANIZATION"),
    ("Go Go", "PERSON"),
    ("Vondel", "GPE"),
    ("Lake Vondel", "LOCATION"),
    ("", "GPE"),
]

TAGGED_SENTENCES = [
    (1, [("Ada", "B-PERSON"), ("Quill", "I-PERSON"), ("flew", "O"), (".", None)]),
    (2, [("In", "O"), ("Vondel", "B-GPE"), ("Labs", "I-ORGANIZATION"), (None, "O")]),
    (3, []),
    (
        5,
        [
            ("Ada", "B-PERSON"),
            ("Quill", None),
            None,
            ("Vondel", "B-FACILITY"),
            ("", "O"),
        ],
    ),
    (-10, [("nothing", "O")]),
    (15, []),
]

TABLES = {
    "feed_records": FEED_RECORDS,
    "raw_pages": RAW_PAGES,
    "info_files": INFO_FILES,
    "dim_news_source": DIM_NEWS_SOURCE,
    "dim_topic": DIM_TOPIC,
    "fact_article": FACT_ARTICLE,
    "fact_blog": FACT_BLOG,
    "fact_report": FACT_REPORT,
    "topic_rules": TOPIC_RULES,
    "stop_words": [
        (word,) for word in ("the", "a", "of", "and", "in", "it's", "Met", "so\n")
    ],
    "gazetteer": GAZETTEER,
    "tagged_sentences": TAGGED_SENTENCES,
}
