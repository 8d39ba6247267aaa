"""Generate small random tables covering the edge cases allowed in the real input tables.

All texts, names, phone numbers and chat ids are synthetic. Values are sampled from small pools,
so ties, duplicates and dangling references are common.
"""

import csv
import io
from datetime import datetime, timedelta
from random import Random

from roomsift.functions.rules import Rules
from tests.support import offer

# Raw rule sheet cells as a user would enter them, before the sheet is loaded.
EDGE_CASE_RULES = Rules(
    agent_name=(
        "ACME Homes",
        "acme homes",
        "Trailing ",
        "O'Neil \\ ${home}",
        "",
        "  ",
        "Unknown Ltd",
    ),
    name_fragment=("REAL TY", "realty", "(agt)", "a+b", " "),
    owner_phrase=("Owner Post", "no agent", "เจ้าของ", "0% fee", "self-managed"),
    agent_phrase=("agent", "co-broke", "ref.*", "finder's fee"),
    profile_phrase=("Brokerage", "branch office"),
)

# Half an hour before daylight saving time starts in the test session's time zone.
START = datetime(2025, 3, 9, 1, 30)

PEOPLE = [
    "ann",
    "Ann",
    "bo",
    "cy ",
    "ดาว",
    "😀",
    "￮",
    "Trailing",
    "real\tty",
    "",
    "Unknown",
    None,
]
AGENTS = [
    "Acme HOMES",
    "trailing ",
    "o'neil \\ ${home}",
    "Best Re alty",
    "x(AGT)",
    "A + B",
]
PHRASES = [
    "OWNER-POST",
    "No Agent",
    "เจ้าของปล่อยเอง",
    "0% fee",
    "self-managed",
    "reagent",
    "co-broke",
    "ref.*",
    "refund",
    "Co-Agent welcome",
    "Welcome, Agent",
    "a brokerage",
    "Branch-Office",
    'say "hi", ok\r\n',
    "budget 9,000",
    "งบ12000",
    "budget 1234567890123",
    "budget ๙",
    "Elm Court II",
    "elm court",
    "ไอ",
    "X",
    "000-111-2222",
    "000 111 2222",
    "0001113333",
    "10001114444",
    "000--111-5555",
    "LINE ID : @Ex.a_1",
    "line:ex-b",
    "online: no",
    "line id @none",
    "owner post, agent welcome",
]
DATE_LABELS = [
    None,
    "",
    "1วัน",
    "3 วัน",
    "5วัน",
    "๖วันที่แล้ว",
    "4 มีนาคม",
    "05 มีนาคม 2025",
    "2 ชั่วโมง",
    "31 กุมภาพันธ์ 2025",
    "9 มีนาคม 2568",
    "5 ม.ค. 2024",
    "28 ธันวาคม เวลา 10:30 น.",
    "9วัน 1 มกราคม 2025",
]
DATE_STRINGS = [
    None,
    "",
    "08/03/2025",
    "02/03/2025",
    "01/03/2025",
    "31/02/2025",
    "2025-03-01",
    "1/3/2025",
    "09/03/2568",
]
PRICES = [
    None,
    "ask",
    "฿8,000 /ด.",
    "9000",
    "9,000.-",
    "฿๑๒,๐๐๐",
    "12,500.50",
    "9,000-12,000",
    "0",
    "1" * 13,
    "٣",
]
SIZES = [
    None,
    [],
    ["\n 28 sqm\n", " 5 ", "1 bed", "1 bath"],
    ["28.0", "5A", "1", "2", "pets"],
    ["28", "5", "1"],
    ["๓๐.๕ ตร.ม.", "12", "STUDIO", None],
    [None, "G", "สตูดิโอ", "\t1"],
    ["1." + "1" * 13, "1" * 13, "x", "1"],
]
PATHS = [
    "99/1.jpg",
    "99/_2.jpg",
    "99/.hidden",
    "100/a.jpg",
    "100/A.jpg",
    "100/old/b.jpg",
    "ห้อง/1.jpg",
    "loose.jpg",
    ".git/x",
    "/rooted.jpg",
    "7/",
    "8/deep/er",
]
FOLDERS = ["empty", "99", "99/sub"]
GROUPS = ["g", "007", "g/market"]


class EdgeCaseRowGenerator:
    """Seeded random row generator for the input tables."""

    def __init__(self, seed: int) -> None:
        self.random = Random(seed)
        self.pick = self.random.choice

    def some(self, pool: list, max_size: int) -> list | None:
        """Sample with replacement from the pool plus null. The list itself may be empty or null."""
        entries = self.random.choices([*pool, None], k=self.random.randint(0, max_size))
        return None if self.random.random() < 0.1 else entries

    def moment(self) -> datetime:
        return START + timedelta(
            minutes=30 * self.random.randrange(5), microseconds=self.pick([0, 900_000])
        )

    def name(self) -> str | None:
        return self.pick(PEOPLE * 2 + AGENTS)

    def text(self) -> str | None:
        content = " ".join(self.random.sample(PHRASES, self.pick([1, 2, 3])))
        return self.pick(
            [
                content,
                content,
                offer(content),
                offer(content),
                offer("owner post"),
                "😀" * 150,
                "",
                None,
            ]
        )

    def post(self, links: int) -> dict:
        return {
            "author": self.name(),
            "shared_author": self.pick([None, None, None, self.name()]),
            "content": self.text(),
            "post_link": self.pick(
                [None, "", *[f"p/{self.random.randrange(links)}"] * 10]
            ),
            "post_id": self.pick([None, "n1"]),
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        """Return the rows in random order, with 10% of them duplicated."""
        rows = rows + self.random.sample(rows, len(rows) // 10)
        return self.random.sample(rows, len(rows))

    def feed_sightings(self) -> list[dict]:
        feeds = [
            (1, "g", 320, DATE_LABELS[:4]),
            (2, "g", 320, DATE_LABELS[:4] * 12 + DATE_LABELS),
        ]
        feeds += [
            (run_id, group_id, 25, DATE_LABELS)
            for run_id in (3, 4)
            for group_id in GROUPS
        ]
        rows = []
        for run_id, group_id, num_rows, date_labels in feeds:
            for seq in self.random.sample(range(-5, 3 * num_rows), num_rows):
                fetched_at = self.moment()
                rows.append(
                    self.post(links=num_rows * 2 if num_rows > 100 else 8)
                    | {
                        "run_id": run_id,
                        "group_id": group_id,
                        "seq": seq,
                        "fetched_at": fetched_at,
                    }
                    | {
                        "received_at": fetched_at
                        + timedelta(seconds=self.pick([-1.5, 0, 3600, 3600.1]))
                    }
                    | {
                        "date_label": self.pick(date_labels),
                        "error": self.pick([None] * 20 + ["", "timeout"]),
                    }
                )
        return self.with_copies(rows)

    def saved_posts(self) -> list[dict]:
        return [
            self.post(links=40)
            | {
                "run_id": self.pick([1, 5, 6]),
                "group_id": self.pick(GROUPS),
                "saved_at": self.moment(),
            }
            | {
                "date": self.pick(DATE_STRINGS),
                "review_label": self.pick([None, "owner", "agent", "skip", "Owner"]),
            }
            for _ in range(200)
        ]

    def csv_text(self) -> str:
        buffer = io.StringIO()
        quoting = self.pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, lineterminator=self.pick(["\n", "\r\n"]), quoting=quoting
        )
        writer.writerow(
            ["", "date", "author", "shared_author", "content", "post_link", "post_id"]
        )
        for row_number in range(self.pick([0, 25, 25])):
            index = self.pick([row_number] * 9 + ["", " 1", "#2", "๑", "1" * 19])
            record = [
                index,
                self.pick(["NA", "null", " ", "a\\"]),
                *self.post(links=9).values(),
            ]
            writer.writerow(
                self.pick([record] * 9 + [record[:-1], [*record, ""], [], [" "]])
            )
        return buffer.getvalue()

    def fetch(self, key_column: str, pool: list[str]) -> dict:
        return {
            "run_id": self.pick([11, 12, 13, 14, 99]),
            key_column: self.pick(pool),
            "fetched_at": self.moment(),
        }

    def portal(self) -> dict[str, list[dict]]:
        search_urls = [f"s/{n}" for n in range(5)]
        listing_urls = [f"d/{n}" for n in range(24)]
        runs = [
            {
                "run_id": run_id,
                "started_at": self.moment(),
                "finished_at": None if run_id == 13 else START,
            }
            | {"targets": ["s/0", *(self.some(search_urls, 4) or [])]}
            for run_id in (11, 12, 13, 14, 15)
        ]
        runs += [
            {"run_id": n, "job": "feed", "targets": self.some([*GROUPS, "h"], 6)}
            for n in (1, 3, 8)
        ]
        runs += [
            {"run_id": 99, "stored_as": "html", "targets": search_urls},
            {"run_id": 16, "targets": None},
        ]
        search_pages = [
            self.fetch("url", search_urls)
            | {
                "links": self.some(listing_urls, 9),
                "next_url": self.pick([*search_urls, "s/gone", None]),
            }
            | {"next_text": self.pick([" Next ›"] * 4 + ["Next ›", None])}
            for _ in range(45)
        ]
        details = [
            self.fetch("url", listing_urls)
            | {
                "has_detail": self.random.random() < 0.9,
                "owner": self.name(),
                "content": self.text(),
            }
            | {"title": self.pick([None, "1BR", "1BR", "Owner Post", "owner post"])}
            | {
                "condo_name": self.pick(
                    [None, "", "Elm Court", "Elm Court", "Elm Court II", "ไอ", "x"]
                )
            }
            | {
                "price_text": self.pick(PRICES + PRICES[2:6] * 2),
                "properties": self.pick(SIZES),
            }
            | {
                "onclick": self.pick(
                    [
                        None,
                        *(f"go(); gotoReviewpage('{n}')" for n in ("", 1, 2, 3, "03")),
                    ]
                )
            }
            for _ in range(220)
        ]
        profiles = [
            self.fetch("profile_id", ["1", "2", "3"])
            | {"profile_text": self.pick([self.text(), "brokerage"])}
            for _ in range(25)
        ]
        return {
            "crawl_runs": runs,
            "search_pages": search_pages,
            "listing_details": details,
            "member_profiles": profiles,
        }

    def publishing(self) -> dict[str, list[dict]]:
        campaigns = [
            {
                "campaign_id": campaign_id,
                "group_ids": self.some(GROUPS, 6),
                "footer": self.pick([None, "\nCall"]),
            }
            | {"messages": self.some(["100. a", "99. b", "", "😀", "￮"], 7)}
            | {"image_paths": self.some([*PATHS, "empty", ""], 8)}
            for campaign_id in range(8)
        ]
        media = [
            {
                "campaign_id": campaign_id,
                "path": path,
                "is_dir": path in FOLDERS,
                "size_bytes": 0,
            }
            for campaign_id in range(1, 9)
            for path in self.random.sample(PATHS + FOLDERS, 8)
        ]
        attempts = [
            {"run_id": run_id, "seq": seq, "campaign_id": self.random.randrange(1, 10)}
            | {"room": self.pick([None, "99", "100"]), "attempted_at": self.moment()}
            | {
                "group_url": "https://social.example/groups/"
                + self.pick([*GROUPS, "g/"])
            }
            | {"success": self.pick([True, False, False, None])}
            for run_id, num_rows in ((1, 90), (2, 40), (3, 1))
            for seq in self.random.sample(range(200), num_rows)
        ]
        return {
            "campaigns": campaigns,
            "media_files": self.with_copies(media),
            "delivery_attempts": self.with_copies(attempts),
        }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table except the stored pages and the rule sheet."""
    generator = EdgeCaseRowGenerator(seed)
    return {
        "feed_sightings": generator.feed_sightings(),
        "saved_posts": generator.saved_posts(),
        "post_csv_files": [
            {"csv_text": text}
            for text in ["", *(generator.csv_text() for _ in range(8))]
        ],
        **generator.portal(),
        **generator.publishing(),
    }
