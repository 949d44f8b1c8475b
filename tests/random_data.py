"""Random test table generation. All names, accounts and malformed documents are synthetic."""

import json
import random

from tests import awkward_data
from tests.support import at

WORDS = (
    *"rocket Rocket said AI-based gps merger the of Labs Lake Go é ﬁ 宇 x_y 42 c++ .".split(),
    *(
        "Ada Quill,",
        "Vondel",
        "Nova Works,",
        "Bureau of Vondel",
        "black hole",
        "",
        "\t",
        "\n",
    ),
)
TIMES = (
    "1970-01-01T00:00:00",
    "1969-12-31T23:59:59.999999",
    "2023-02-28T12:00:00",
    "2024-01-01T00:00:00",
    "2024-02-29T00:00:00",
    "2024-03-02T00:00:00",
    "2024-03-10T02:30:00",
)
SITES = (
    "Sky Post",
    "Sky Post",
    " Sky Post",
    "Café Wire",
    "cafe wire",
    "New Site",
    "",
    "ｚ",
    "🚀",
)
FEEDS = ("articles", "articles", "blogs", "reports", "podcasts")
KEYWORDS = ("aa", "Aa", "bb", "cc", "é", "No keywords", "", " ")
ENTITIES = (
    "A (PERSON)",
    "a (PERSON)",
    "B (GPE)",
    "É (GPE)",
    "C (LOCATION)",
    " (GPE)",
    "",
)


class RandomTables:
    def __init__(self, seed):
        self.draw = random.Random(seed)

    def tables(self):
        feed_records = [
            {"record_no": n, "feed": self.any(FEEDS), "pulled_at": at(self.any(TIMES))}
            | self.record(at)
            for n in range(-20, 280)
        ]
        bodies = [self.body() for _ in range(40)]
        bodies += [bodies[0][:-1], "", "{}"]
        pages = [
            (
                n,
                self.any(FEEDS),
                f"{self.any(range(50))}.json",
                at(self.any(TIMES)),
                body,
            )
            for n, body in enumerate(self.with_repeats(bodies), start=-5)
        ]
        return awkward_data.TABLES | {
            "feed_records": self.with_repeats(feed_records),
            "raw_pages": pages,
            "fact_article": self.facts(200),
            "fact_blog": self.facts(60),
            "fact_report": self.facts(12),
        }

    def any(self, values):
        return self.draw.choice(values)

    def maybe(self, values):
        return None if self.draw.random() < 0.15 else self.any(values)

    def some(self, factory):
        return self.maybe(
            [[self.maybe([factory()]) for _ in range(self.any(range(3)))]]
        )

    def text(self, tokens, max_tokens, separator=" "):
        return self.maybe(
            [
                separator.join(
                    self.draw.choices(tokens, k=self.any(range(max_tokens + 1)))
                )
            ]
        )

    def with_repeats(self, rows):
        rows = rows + self.draw.choices(rows, k=len(rows) // 6)
        return self.draw.sample(rows, len(rows))

    def author(self):
        accounts = {
            network: self.maybe(["", " ", "a", "b"]) for network in ("x", "bluesky")
        }
        return {
            "name": self.maybe(["Zoë", "zoe ", "宇", "Al\t"]),
            "socials": self.maybe([accounts]),
        }

    def record(self, convert_timestamp):
        return {
            "id": self.maybe(range(-3, 60)),
            "title": self.text(WORDS, 2),
            "authors": self.some(self.author),
            "url": self.maybe(["u", "", "u" * 256, "u" * 255 + " "]),
            "news_site": self.maybe(SITES),
            "summary": self.text(WORDS, 12),
            "published_at": convert_timestamp(self.maybe(TIMES)),
            "updated_at": convert_timestamp(self.maybe(TIMES)),
            "featured": self.maybe([True, False]),
            "launches": self.some(
                lambda: {"launch_id": self.maybe([str(self.any(range(80)))])}
            ),
            "events": self.some(lambda: {"event_id": self.maybe(range(80))}),
        }

    def body(self):
        def add_utc_offset(timestamp):
            return timestamp and timestamp + self.any(["Z", "+02:00", "-00:30"])

        records = [self.record(add_utc_offset) for _ in range(self.any(range(8)))]
        for record in records[::3]:
            field = self.any(
                ["id", "featured", "authors", "launches", "updated_at", "extra"]
            )
            record[field] = self.any(["x", "", "12", 1.5, True, {}, []])
        return json.dumps(records, indent=2, ensure_ascii=self.any([True, False]))

    def facts(self, count):
        rows = [
            (
                self.any(range(-2, count // 2)),
                self.maybe([2, 3, 4, 5, 7, 12, 99]),
                self.maybe([1, 2, 3, 4, 8, 9, 77]),
                at(self.maybe(TIMES)),
                self.text(WORDS, 2),
                self.maybe(["u", "u ", "u" * 256]),
                at(self.maybe(TIMES[:2])),
                self.text(KEYWORDS, 5, ","),
                self.text(ENTITIES, 5, ", "),
            )
            for _ in range(count)
        ]
        return self.with_repeats(rows)
