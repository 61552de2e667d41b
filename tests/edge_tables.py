"""Synthetic raw tables drawn from small value sets to produce many ties, key collisions and boundary values."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone

from ridelake.lookups import SHEET_LAYOUTS

LINES = ["SEM:A", "SEM:B", "C38:A", "SEM:03", "SEM:3", "x", ""]
SHORT_NAMES = ["A", "B", "03", "3", ""]
STOP_CODES = ["0001", "0002", "0003", "0012", "1234", "AB12", "0000", "00é1"]
STOPS = [
    *(f"{network}:{code}" for network in ("SEM", "C38") for code in STOP_CODES),
    "",
    "plain",
    "SEM:0001:x",
]
TIMETABLE_STOPS = ["1", "2", "3", "12", "0012", "12345", "AB12", "", "é1", "9"]
CLUSTERS = ["SEM:Z1", "SEM:Z2", "SEM:Z3", "SEM:Z4", "C38:Z", "xSEM:Y", "sem:z1", ""]
NAMES = [
    "Gare",
    "gare ",
    "Église",
    "Eglise",
    "Le Total",
    "Parc Nord",
    "Parc Sud",
    "",
    "A",
    "ÿ",
]
CITIES = ["Ville", "VILLE", "Été", "Ete", "Ville ", ""]
DATES = [20211224, 20211231, 20220101, 20220102, 20220103, 20220107, 20220110]
EDGE_DATES = [
    0,
    202211,
    20220230,
    19691231,
    19700101,
    20491231,
    20500101,
    10000101,
    99991231,
]
DELAYS = [
    -61,
    -60,
    0,
    60,
    120,
    121,
    300,
    301,
    600,
    601,
    721,
    86400,
    2**31 - 1,
    -(2**31),
]
COUNTS = ["1", "2.5", "0", "-3", "10.25", "007", "n.c.", "", None, None]
SHEET_CODES = ["S1", "S2", "PPM", "Pnuit", "MOTIFOD1", "MOTIFOD8", "x", ""]
WORKBOOK_PATHS = ["s/A.xls", "s/A.2.xls", "s/v1.0/03.xls", "3", "s/.xls", "s/B.xls"]
NEW_YEARS_EVE = datetime(2021, 12, 31, tzinfo=timezone.utc)


class EdgeCaseTableGenerator(random.Random):
    """Seeded random generator of raw tables containing edge cases."""

    def tables(self) -> dict[str, list]:
        """Generate the rows of every raw table, keyed by table name."""
        tables_allowing_duplicates = {
            "transit_lines": self.some(self.line, 14),
            "line_stops": self.some(lambda: self.stop() | self.place_on_line(), 45),
            "line_clusters": self.some(
                lambda: self.saved_cluster() | self.place_on_line(), 50
            ),
            "cities": self.some(self.city, 7),
            "stops": self.some(
                lambda: (self.maybe([*STOP_CODES, ""]), self.maybe([0, 1, 2])), 12
            ),
            "calendar_dates": self.some(
                lambda: (self.choice("abcdz"), self.choice(DATES + EDGE_DATES)), 35
            ),
            "stop_times": [
                (
                    f"T{trip}",
                    self.choice(TIMETABLE_STOPS),
                    self.clock(),
                    self.clock(),
                    sequence,
                )
                for trip in range(1, 64)
                for sequence in self.sample(range(-1, 6), self.randrange(7))
            ],
            "realtime_log": self.some(self.sighting, 3000),
            "realtime_responses": [
                (
                    response_id,
                    self.maybe(CLUSTERS),
                    *self.answer(self.up_to(self.route, 2)),
                )
                for response_id in range(150)
            ],
        }
        return {
            **{
                name: rows + self.choices(rows, k=len(rows) // 5)
                for name, rows in tables_allowing_duplicates.items()
            },
            "trips": [
                (
                    f"T{trip}",
                    self.choice([*SHORT_NAMES, "Z"]),
                    self.choice("abcde"),
                    self.maybe([0, 1, 2]),
                )
                for trip in range(60)
            ],
            "network_responses": [
                (response_id, *response)
                for response_id, response in enumerate(self.crawl())
            ],
            "survey_sheet_rows": [
                (path, *row) for path in WORKBOOK_PATHS for row in self.workbook()
            ],
        }

    def maybe(self, values, null_probability=0.06):
        return None if self.random() < null_probability else self.choice(values)

    def some(self, factory, count):
        return [factory() for _ in range(count)]

    def up_to(self, factory, max_count):
        return self.some(factory, self.randint(0, max_count))

    def line(self):
        line_id = self.choice(LINES)
        return {
            "id": self.maybe([line_id]),
            "gtfsid": self.maybe([line_id, line_id, line_id, self.choice(LINES)]),
            "shortname": self.maybe(SHORT_NAMES),
            "mode": self.maybe(["BUS", "ALL"], 0.3),
            "type": self.maybe(["TRAM", "SCOL", "tram"]),
        }

    def city(self):
        return {
            "ref_insee": self.maybe(["01", "02", "003", ""]),
            "commune": self.maybe(CITIES[:3]),
            "surf_ha": self.maybe([0.0, -1.0, 250.5]),
        }

    def place(self):
        return {
            "name": self.maybe(NAMES),
            "city": self.maybe(CITIES),
            "lat": self.maybe([45.0, 45.001, 45.002, 45.005, 45.02, 0.0]),
            "lon": self.maybe([5.0, 5.0013, 5.0031, 5.02, -0.5]),
        }

    def stop(self):
        stop_id = self.choice(STOPS)
        code = self.maybe([stop_id[4:8], stop_id[4:8], self.choice(STOP_CODES)])
        cluster_fields = {
            "clustergtfsid": self.maybe(CLUSTERS),
            "cluster": self.maybe(CLUSTERS),
        }
        return (
            self.place() | {"id": self.maybe([stop_id]), "code": code} | cluster_fields
        )

    def cluster(self):
        return self.place() | {"id": self.maybe(CLUSTERS), "code": self.maybe(CLUSTERS)}

    def saved_cluster(self):
        return self.cluster() | {
            "visible": self.maybe(["True", " t ", "NO", "?", "", "1"])
        }

    def place_on_line(self):
        return {"line_id": self.choice(LINES), "way_order": self.randrange(-1, 7)}

    def clock(self):
        morning_time = (
            f"{self.choice(['7', '07', '08'])}:{self.randrange(0, 60, 2):02}:00"
        )
        return self.maybe(
            [morning_time] * 20
            + ["", "7h", "06:45:00", "01:59:59", "26:00:00", "99:99:99"]
        )

    def moment(self):
        time_offset = timedelta(hours=22, minutes=15 * self.randrange(16))
        return (
            NEW_YEARS_EVE
            + time_offset
            + timedelta(microseconds=self.choice([0, 0, 1, -1]))
        )

    def sighting(self):
        day_offset = timedelta(days=self.choice([0] * 20 + [*range(-20, 2)]))
        return {
            "call_timestamp": self.moment() + day_offset,
            "cluster_id": self.choice(CLUSTERS[:2]),
            "pattern_id": self.maybe(["SEM:A:0:1", "SEM:A:1:1", "SEM:B", "x"]),
            "stop_id": self.maybe([*STOPS[:2], "0001"]),
            "trip_id": self.maybe(["SEM:T1", "C38:T1", "T2", "SEM:T:3"]),
            "service_day": self.maybe([int((NEW_YEARS_EVE + day_offset).timestamp())]),
            "scheduled_arrival": self.maybe([-60, 25200, 79200, 86400, 87000, 90600]),
            "arrival_delay": self.maybe(DELAYS),
            "realtime": self.maybe([True] * 9 + [False]),
            "realtime_state": self.maybe(["UPDATED", "CANCELED"]),
        }

    def route(self):
        times = self.up_to(
            lambda: {"arrivalDelay": self.maybe(DELAYS), "headsign": self.maybe(NAMES)},
            2,
        )
        return {
            "pattern": self.maybe([{"id": "p", "extra": [1]}, {}]),
            "times": self.maybe([times]),
        }

    def occupancy(self):
        def generate_load_factors():
            return self.maybe(
                [self.up_to(lambda: self.maybe([0, 0.25, 0.8, 1, -0.5]), 5)]
            )

        time_slots = self.up_to(
            lambda: self.choice(["06:00", "10:00", "16:00", "19:00"]), 5
        )
        directions = {
            "routeDirection": self.maybe(
                [{"a": generate_load_factors(), "": generate_load_factors()}]
            )
        }
        return {
            "timeSlots": self.maybe([time_slots]),
            "occupancy": self.maybe([directions]),
        }

    def answer(self, payload):
        """Return a poll timestamp, HTTP status and response body. Some bodies are deliberately malformed."""
        body = json.dumps(payload, ensure_ascii=self.random() < 0.5)
        malformed = [
            body[:-1],
            body[: len(body) // 2],
            f"{body}x",
            "",
            "null",
            '{"error":"x"}',
            "<html>",
        ]
        return (
            self.moment(),
            self.maybe([200] * 12 + [500]),
            self.maybe([body, f" {body}\n"] * 15 + malformed),
        )

    def crawl(self):
        endpoints = {
            "lines": (["p1", "p2", "p3"], lambda: self.up_to(self.line, 8)),
            "cities": (["p1", "p2", "p3"], lambda: self.some(self.city, 4)),
            "clusters": (LINES, lambda: self.up_to(self.cluster, 4)),
            "stops": (LINES, lambda: self.up_to(self.stop, 12)),
            "occupancy": (STOPS, self.occupancy),
        }
        for endpoint, (keys, generate_payload) in endpoints.items():
            for key in self.choices(keys, k=2 * len(keys)):
                yield endpoint, key, *self.answer(generate_payload())

    def workbook(self):
        def generate_sheet_name():
            codes = self.choices(SHEET_CODES, k=self.choice([0, 0, 1, 1, 2, 3]))
            return "-".join([self.choice(["MD", "MD", *SHEET_LAYOUTS, "MDX"]), *codes])

        sheet_names = sorted(set(self.some(generate_sheet_name, 30)))
        index_rows = [
            [name]
            for name in sheet_names
            for _ in range(self.choice([0, 1, 1, 1, 1, 2]))
        ]
        for row_idx, cells in enumerate(
            [*index_rows, [], [None], [""], ["MD-missing"]]
        ):
            yield "SOMMAIRE", row_idx, cells
        for name in sheet_names:
            yield from self.sheet(name)

    def sheet(self, name):
        layout = SHEET_LAYOUTS.get(name.split("-")[0], SHEET_LAYOUTS["MD"])
        margins = (
            layout.directed_margin_titles
            if name.startswith("MD-S")
            else layout.margin_titles
        )
        titles = [
            *NAMES,
            *SHORT_NAMES,
            "Total",
            None,
            layout.label_titles[0],
            margins[0],
        ]
        header = [
            self.choice(layout.label_titles),
            *self.up_to(lambda: self.choice(titles), 6),
            *margins,
        ]
        if self.random() < 0.3:
            self.shuffle(header)
        yield name, layout.header_row, [self.maybe([title], 0.03) for title in header]
        for row_idx in self.sample(
            [0, 1, *range(layout.header_row + 1, 20)], self.randrange(9)
        ):
            cells = [
                self.maybe(NAMES if title in layout.label_titles else COUNTS, 0.01)
                for title in header
            ]
            yield name, row_idx, self.choice([cells] * 6 + [cells[:-1], [*cells, "9"]])
