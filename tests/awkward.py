"""Small input tables covering edge cases: nulls, ties, duplicates, malformed bodies, poles and the antimeridian.

All names, addresses, phone numbers and corrupted responses here are synthetic test data.
"""

from __future__ import annotations

import json
import random
from math import inf, nan

from tests.support import at

CENTERS = {
    "01001": (34.05, -118.25),
    "01002": (34.06, -118.24),
    "20001": (-16.8, 179.999),
    "30001": (89.995, 10.0),
}
ZIPS = [*CENTERS, *CENTERS, "01001", "40001", "1001", "01001 ", "", None]
ALIASES = ["cafes,roasters", "cafes,roasters", "gyms", "shoes,gyms"]
CATEGORIES = [
    "Coffee",
    "Coffee",
    "Gym",
    "Tea",
    "Shoes",
    "coffee",
    "Bakery",
    "all",
    "",
    None,
]
NAMES = [
    "Brewlark",
    "BREWLARK  Kiosk",
    "Café Ñimbo",
    "Velvo Deli",
    "Elvo",
    "Corner Shop",
    " corner  shop ",
    "Corner Shops",
    "D.V.Q.",
    'The "Q" \\ Bar\t',
    "茶屋 ☕🏡",
    "茶屋 ☕🏡🌵",
    "aaaa",
    "aaaaa",
    "ab",
    " ",
    "",
    None,
]
RATINGS = [4.0, 4.0, 4.25, 4.35, 4.5, 4.96, 5.0, 3.9, 0.0, -0.25, 7.5, None]
EDGE_CASE_PRICES = [None, 0, -5, 749_999, 750_000, 2**33]
URLS = [*(f"https://directory.example/{n}" for n in range(40)), "", None]
PHONES = ["+15550100", "+1 (555) 01-00", "+15550199", "n/a", "", "", None, None]
ADDRESSES = [
    "12 Oak St, Town",
    "12  OAK st, town ",
    "112 Oak St, Town",
    "12 Oak St #4",
    "7 Río Way, Town",
    "Oak St",
    'Lot "9" \\ Pine\nRd',
    ", Town",
    " ",
    "",
    None,
]
QUERIES = ["oak home tour", "OAK, home tour!", "river loft", "ツアー", "!!", "", None]
TITLE_WORDS = [
    "Oak",
    "home",
    "TOUR",
    "river",
    "loft",
    "12 Oak St",
    "112 Oak St.",
    "7 RÍO way",
    "#4",
    "ツアー",
    "&amp;",
]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "<html></html>",
    "null",
    "7",
    "{} trailing",
    "{'quoted':1}",
    '{"a":1},{"b":2}',
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate edge-case rows for each input table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    return {
        "category_groups": [
            {"category": category, "aliases": aliases, "color": f"#00000{n}"}
            for n, (category, aliases) in enumerate(
                zip(["Coffee", "Tea", "Gym", "Shoes"], ALIASES, strict=True)
            )
        ],
        "chain_names": [
            {"chain": chain, "priority": priority}
            for chain, priority in [
                ("Kiosk", 1),
                ("Brewlark", 1),
                ("Elvo", 2),
                ("CAFÉ ÑIMBO", 3),
                ("D.V.Q.", 4),
            ]
        ],
        "markets": [
            _market("A/B 1", 13.9, QUERIES[0], 7, 2),
            _market("", 12.0, QUERIES[0], 3, 0),
            _market("007", 16.2, QUERIES[2], 0, 9),
            _market("idle", 11.5, "!!", 6, 1),
        ],
        "zip_areas": [
            {
                "zip": zip_code,
                "market": market,
                "mapped": mapped,
                "neighborhood": "Old Town",
                "city": "Town",
                "lat": CENTERS.get(zip_code, (34.05, 0))[0],
                "lng": CENTERS.get(zip_code, (0, -118.25))[1],
            }
            for zip_code, market, mapped in [
                ("01001", "A/B 1", True),
                ("01002", "A/B 1", True),
                ("20001", "", True),
                ("30001", "007", True),
                ("40001", "007", False),
                ("50001", "idle", True),
            ]
        ],
        "businesses": generator.rows(500, "business_id", generator.business),
        "places": generator.rows(900, "id", generator.place),
        "home_listings": generator.rows(300, "listing_id", generator.listing),
        "video_catalog": [generator.video(n) for n in range(120)],
        "business_pages": generator.log(
            260, "request_id", "fetched_at", generator.business_page
        ),
        "listing_feed": generator.log(
            200, "feed_id", "received_at", generator.feed_row
        ),
        "geocode_pages": generator.log(
            120, "request_id", "fetched_at", generator.geocode_page
        ),
        "video_pages": generator.log(
            200, "request_id", "fetched_at", generator.video_page
        ),
    }


def _market(
    name: str, zoom: float, video_query: str, video_limit: int, num_slots: int
) -> dict:
    return {
        "market": name,
        "center_lat": 1.5,
        "center_lng": 2.5,
        "zoom": zoom,
        "video_query": video_query,
        "video_limit": video_limit,
        "key_chains": ["Brewlark", "Elvo", "Elvo", None] if num_slots else [],
        "slots": [{"lng": 10.0 + n, "lat": 20.0 + n} for n in range(num_slots)],
    }


class _EdgeCaseGenerator(random.Random):
    def rows(self, count, id_column, make_row):
        return [
            {id_column: 2**40 + n, **make_row()}
            for n in self.sample(range(3 * count), count)
        ]

    def log(self, count, id_column, time_column, make_row):
        rows = sorted(
            self.rows(count, id_column, make_row), key=lambda row: row[id_column]
        )
        for row in rows:
            days = self.choice([0, 0, 0, 7, 40])
            minutes = 10 * self.randrange(14)
            row[time_column] = at(
                days=days, minutes=minutes, microseconds=self.choice([0, 0, 0, 1, -1])
            )
        return rows + self.sample(rows, count // 10)

    def some_of(self, fields):
        return {name: value for name, value in fields.items() if self.random() < 0.93}

    def point(self, zip_code):
        if self.random() < 0.1:
            return self.choice(
                [
                    (None, 1.0),
                    (nan, nan),
                    (0.0, 5.0),
                    (5.0, 0.0),
                    (-118.25, 34.05),
                    (90.0, 180.0),
                ]
            )
        lat, lng = CENTERS.get(zip_code, CENTERS["01001"])
        jitter = self.choice([2, 6, 100]) * 0.0004
        lng += self.uniform(-jitter, jitter) * (3000 if lat > 89 else 1)
        return round(min(lat + self.uniform(-jitter, jitter), 90.0), 4), round(
            (lng + 180) % 360 - 180, 4
        )

    def entry(self, zip_code):
        lat, lng = (None if value != value else value for value in self.point(zip_code))
        street = self.choice(["5 O'Hare St (Rear) #2", "1 Río ~*! + Way", "", None])
        return self.some_of(
            {
                "name": self.choice(NAMES + [f"New {n}" for n in range(12)]),
                "url": self.choice(URLS),
                "phone": self.choice(PHONES),
                "rating": self.choice(RATINGS),
                "coordinates": self.some_of({"latitude": lat, "longitude": lng}),
                "location": self.some_of(
                    {
                        "address1": street,
                        "city": self.choice(["Town", "", None]),
                        "state": "ZZ",
                    }
                ),
            }
        )

    def answer(self, payload):
        body = json.dumps(payload, ensure_ascii=self.random() < 0.5)
        if self.random() < 0.2:
            body = self.choice(
                [
                    *MALFORMED_BODIES,
                    body[:-1],
                    body[: len(body) // 2],
                    "{}",
                    "[]",
                    '{"error":"busy"}',
                ]
            )
        return {
            "status": self.choice([200] * 12 + [299, 300, 429, 500, None]),
            "body": body,
        }

    def business(self):
        zip_code = self.choice(ZIPS + ["01001"] * 12)
        aliases = self.choice(
            [
                ["cafes"],
                ["cafes", "roasters", "cafes"],
                ["gyms", None],
                ["Gyms"],
                ["food"],
                [],
                None,
            ]
        )
        return {
            **self.entry(zip_code),
            "zip": zip_code,
            "aliases": aliases,
            "rating": self.choice([*RATINGS, nan]),
        }

    def place(self):
        zip_code = self.choice(ZIPS + ["01001"] * 12)
        lat, lng = self.point(zip_code)
        return {
            "name": self.choice(NAMES),
            "lat": lat,
            "lng": lng,
            "zip": zip_code,
            "category": self.choice(CATEGORIES),
            "rating": self.choice([*RATINGS, nan, inf]),
            "yelp_url": self.choice(URLS + [None] * 200),
            "waymo_url": self.choice(["ride", "", None]),
            "phone": self.choice(PHONES),
            "address": self.choice(ADDRESSES),
            "market": self.choice(["CA", "ca", "007", "", None]),
            "chain": self.choice(["Brewlark", "Other", "", None]),
            "redfin_url": self.choice(["area", "", None]),
        }

    def offer(self):
        return {
            "address": self.choice(ADDRESSES),
            "zip": self.choice(ZIPS),
            "redfin_url": self.choice(["page", "", None]),
            "price": self.choice(
                [*EDGE_CASE_PRICES, *(self.randrange(7, 12) * 10**5 for _ in range(9))]
            ),
            "beds": self.choice([None, 0, 3]),
            "baths": self.choice([None, 0.0, nan, 2.0, 2.25]),
            "sqft": self.choice([None, 0, 800, 1000, 1000, 1200, 1201, 2**31 - 1]),
        }

    def feed_row(self):
        row = self.offer()
        return (
            {**row, "address": self.choice(ADDRESSES[:3])}
            if row["zip"] == "20001"
            else row
        )

    def listing(self):
        row = self.offer()
        lat, lng = self.point(row["zip"])
        status = self.choice(
            ["active", "active", "active", "sold", "sold", "Active", None]
        )
        return {
            **row,
            "name": self.choice(["Home", "", None]),
            "lat": lat,
            "lng": lng,
            "mls_status": status,
        }

    def business_page(self):
        zip_code = self.choice(ZIPS + [None] * 3)
        lat, lng = self.point(self.choice(list(CENTERS)))
        entries = [
            self.entry(zip_code) for _ in range(self.choice([0, 3, 8, 8, 8, 50]))
        ]
        return {
            "zip": zip_code,
            "categories": self.choice([*ALIASES, *ALIASES, "gyms, cafes", "", None]),
            "rating": self.choice(
                ["4", "4.5abc", " 45e-1", ".5", "-1", "0", "1e", "abc", "", None]
            ),
            "name": self.choice(
                ["corner", "ELVO", "é", "ab", "☕🏡", " ", ".", "nowhere", "", None]
            ),
            "lat": self.choice([str(lat)] * 8 + ["undefined", "34d", ""]),
            "lng": str(lng),
            **self.answer(
                {
                    "businesses": entries + self.choice([[], [], [], [None]]),
                    "took_ms": 3,
                }
            ),
        }

    def geocode_page(self):
        hits = [
            self.some_of(
                {
                    "lat": self.choice(
                        ["34.05", " +34.06", "34.5N", "-16.8", "0", "91", "n/a", ""]
                    ),
                    "lon": self.choice(["-118.25", "-118.25° ", "-179.99", None]),
                }
            )
            for _ in range(self.randrange(4))
        ]
        return {"q": self.choice(ADDRESSES[:5] + ADDRESSES[6:]), **self.answer(hits)}

    def video(self, index):
        return {
            "video_id": f"{'vV'[index % 2]}{index // 2}",
            "channel": "Homes",
            "published": self.choice(["2024-05-01T", None]),
            "title": " ".join(self.choices(TITLE_WORDS, k=self.randrange(5))) or None,
            "lang": self.choice(["en", "en-GB", "es", None]),
            "kind": self.choice(["video"] * 6 + ["playlist", None]),
            "thumb_medium": self.choice(["m", "", None]),
            "thumb_default": self.choice(["d", "", None]),
        }

    def video_page(self):
        items = [
            self.some_of(
                {
                    "id": {
                        "videoId": self.choice(
                            [f"v{self.randrange(15)}"] * 8 + ["V1", "", None]
                        )
                    },
                    "snippet": self.some_of(
                        {
                            "title": self.choice(TITLE_WORDS),
                            "channelTitle": self.choice([*"abcdefG", ""]),
                            "publishedAt": "2024",
                            "thumbnails": self.some_of(
                                {
                                    "medium": {"url": self.choice(["m", ""])},
                                    "default": {"url": "d"},
                                }
                            ),
                        }
                    ),
                }
            )
            for _ in range(self.choice([0, 1, 4, 4, 7]))
        ]
        return {
            "q": self.choice(QUERIES),
            "max_results": self.choice(
                [None, "3", "03", "50", "51", "0", "3\n", "ten", ""]
            ),
            "page_token": self.choice([None, None, "", "3", "6", "9", "x", "9" * 25]),
            **self.answer(
                self.some_of(
                    {
                        "nextPageToken": self.choice(["3", "6", "9", "x", "12", ""]),
                        "items": items,
                    }
                )
            ),
        }
