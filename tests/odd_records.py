"""Generate small input tables with the data quality issues seen in real deliveries, plus extra edge cases.

All names, addresses and corrupt files here are synthetic test data.
"""

import io
import random
import zipfile
from collections.abc import Mapping
from datetime import date, datetime, timedelta

from platbook.records import RECORD_TABLES
from platbook.sources.tables import TABLE_SCHEMAS

HOT_PARCEL = "8800"

_SMALLINTS = (
    "building_or_improvement_number",
    "sale_seq_num",
    "property_sequence_number",
)
_WIDTHS = {"asmt_main": 39}
_FIXED_POSITIONS = {
    "asmt_main": {29: "property_zip"},
    "trans_main": {6: "recording_date", 7: "sales_price_amount"},
}

_ZIPS = ["32003", "32003", "32003", "01234", "01234", "71505", "a/b=c%"]
_BAD_ZIPS = [
    "1234",
    " 32003",
    "32003-0037",
    "00000",
    "0000",
    "",
    "3200X",
    "32003\n",
    "o'hare\\",
    "${spark.master}",
]
_BAD_NUMBERS = [
    "1,250.00",
    "UNK",
    "1e5",
    " 2000",
    "2000\n",
    "٢٠٠٠",
    ".5",
    "5.",
    "-3000",
    "0",
    "",
    "1234567890123",
]
_BAD_DATES = [
    "2011-02-30",
    "03/15/2009",
    "2011-2-3",
    "1899-12-31",
    "2100-01-01",
    "2011-02-03 ",
    "2011-02-03\n",
    "",
]
_EDGE_CASE_TEXTS = [
    '1 "OPEN',
    "2 A,B\\",
    "  3 PAD ",
    "4 PEÑA ß",
    "5 TWO\nLINES",
    "6 CR\rLF\r\nX",
    "#7",
    "",
    "NA",
    "8 🏠",
    "-",
]
_STREETS = ["ALDER ST", "ALDER CT", "ALDERS ST #1", "ALDERS ST #2", "BIRCH AVE", "A"]

# A typical location, one on the antimeridian and one at the North Pole.
_TOWN_COORDINATES = [
    (25.0124, -89.9929),
    (25.0124, -89.9929),
    (-16.5, 179.9995),
    (89.9985, 10.0),
]


def field_names(table: str) -> list[str]:
    """Return the ordered field names of a table's delimited lines, including filler fields."""
    fixed_positions = _FIXED_POSITIONS.get(table, {})
    columns = [
        declaration.split()[0] for declaration in TABLE_SCHEMAS[table].split(",")
    ]
    names = [
        column
        for column in columns
        if column not in ("seq", "loaded_at", *fixed_positions.values())
    ]
    names.insert(2, "filler_02")
    names += [
        f"filler_{position}"
        for position in range(len(names), min(fixed_positions, default=0))
    ]
    for position, name in fixed_positions.items():
        names.insert(position, name)
    return names + [
        f"filler_{position}" for position in range(len(names), _WIDTHS.get(table, 0))
    ]


def member_name(table: str) -> str:
    return f"{RECORD_TABLES[table].family}\\{RECORD_TABLES[table].stem}.txt"


def layout_rows() -> list[dict]:
    return [
        {
            "family": table.family,
            "table_name": f"ut{table.stem}",
            "ordinal": position,
            "field_name": name,
            "date_type": (
                "smallint"
                if name in _SMALLINTS
                else "bigint" if name.endswith("_id") else "varchar"
            ),
        }
        for table in RECORD_TABLES.values()
        for position, name in reversed(list(enumerate(field_names(table.name))))
    ]


def make_line(table: str, **values) -> str:
    """Build a pipe-delimited line with all of a table's fields, leaving unspecified fields empty."""
    return "|".join(
        "" if values.get(name) is None else str(values[name])
        for name in field_names(table)
    )


def archive(
    members: Mapping[str, str], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a zip archive of text files. Record table names map to their member names; other names are used as is."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as zip_file:
        for name, text in members.items():
            zip_file.writestr(
                member_name(name) if name in RECORD_TABLES else name,
                text.encode("latin-1", "replace"),
            )
    return buffer.getvalue()


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables, skewed so that one parcel has about a third of the property rows."""
    generator = _RecordGenerator(seed)
    worklist = [
        "32003",
        "1234",
        "01234",
        None,
        "99999",
        "32003-0037",
        "a/b=c%",
        "",
        "o'hare\\",
        "${spark.master}",
    ]
    return generator.records(documents=500) | {
        "field_layout": layout_rows(),
        "zip_worklist": [{"zipcode": zip_code} for zip_code in worklist],
        "update_lines": generator.update_lines(),
        "bulk_archives": generator.archives(),
    }


class _RecordGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.parcels = [
            self._parcel(parcel_id)
            for parcel_id in [HOT_PARCEL, *map(str, range(1, 70))]
        ]

    def records(self, documents: int) -> dict[str, list[dict]]:
        parcels = (
            self.random.sample(self.parcels[1:], min(60, documents // 2))
            + self.parcels[:1]
        )
        trans_ids = self.random.sample(range(1, 600), documents)
        main_rows = [self._document(trans_id) for trans_id in trans_ids]
        tables = {
            "asmt_main": [self._assessment(parcel) for parcel in parcels + parcels[:8]],
            "asmt_building": [
                self._building(parcel)
                for parcel in self.random.choices(parcels, k=2 * len(parcels))
            ],
            "asmt_sale": [
                self._assessor_sale(parcel)
                for parcel in self.random.choices(parcels, k=2 * len(parcels))
            ],
            "asmt_garage": [
                self._garage(parcel)
                for parcel in self.random.choices(parcels, k=2 * len(parcels))
            ],
            "asmt_pool": [
                self._pool(parcel)
                for parcel in self.random.choices(parcels, k=len(parcels))
            ],
            "asmt_history": [
                self._past_year(parcel)
                for parcel in self.random.choices(parcels, k=5 * len(parcels))
            ],
            "trans_main": main_rows
            + [self._document(trans_id) for trans_id in trans_ids[::12]],
            "trans_property": [
                self._property(document)
                for document in main_rows + main_rows[::9] + main_rows[::27]
            ],
        }
        rerecorded_ids = {document["trans_id"] for document in main_rows[::20]}
        for rows in (tables["trans_main"], tables["trans_property"]):
            rows += [
                row | {"trans_id": f"1{row['trans_id']}000"}
                for row in rows
                if row["trans_id"] in rerecorded_ids
            ]
        return {
            name: self._shuffled(rows + rows[::15]) for name, rows in tables.items()
        }

    def update_lines(self) -> list[dict]:
        updates = [
            {
                "batch_no": batch_no,
                "member_name": self._mostly(member_name(table), ["Asmt/Main.txt"])
                or "Other.txt",
            }
            | {
                "line_text": self._mostly(text, [f"{text}\r"]),
                "received_at": self._moment(self._day()),
            }
            for batch_no in (1, 2, 3)
            for table, texts in self._lines().items()
            for text in texts
        ]
        lines = [row | {"line_id": line_id} for line_id, row in enumerate(updates, 1)]
        return self._shuffled(lines + lines[::10])

    def archives(self) -> list[dict]:
        def build_archive(
            line_sep: str, suffix: str, exclude_table: str = "", **overrides: str
        ) -> bytes:
            members = {
                table: line_sep.join(lines) + suffix
                for table, lines in self._lines().items()
                if table != exclude_table
            }
            return archive(
                members | overrides,
                zipfile.ZIP_STORED if "notice" in overrides else zipfile.ZIP_DEFLATED,
            )

        contents = {
            "10.zip": build_archive("\n", "\n"),
            "9.zip": build_archive("\r\n", "", exclude_table="asmt_pool"),
            "with empty member.zip": build_archive(
                "\n", "\n\n", asmt_garage="", asmt_pool="\n"
            ),
            "bad checksum.zip": build_archive("\n", "\n", notice="read me").replace(
                b"read me", b"read us"
            ),
            "cut off.zip": build_archive("\n", "\n")[:900],
            "no members.zip": archive({}),
            "null.zip": None,
            "zero bytes.zip": b"",
        }
        return [
            {"archive_name": name, "archive_bytes": content}
            for name, content in contents.items()
        ]

    def _lines(self) -> dict[str, list[str]]:
        records = self.records(documents=30)
        return {
            table: [self._dirty_line(table, row) for row in records[table]]
            for table in RECORD_TABLES
        }

    def _dirty_line(self, table: str, row: dict) -> str:
        int_edge_cases = ["+01", "-0", "1.0", " 1", "9" * 19, "NA"]
        int_fields = {
            name: self._mostly(row.get(name), int_edge_cases) for name in _SMALLINTS
        }
        filler = self.random.choice(["x", "NULL", "na", " NA", "#N/A N/A"])
        text = make_line(table, **row | int_fields | {"filler_02": filler}).replace(
            "\n", ""
        )
        return (
            self._mostly(
                text, ["", "   ", "\t", f"{text}|", text[: len(text) // 2], f"{text}\r"]
            )
            or ""
        )

    def _parcel(self, parcel_id: str) -> dict:
        lat, lon = self.random.choice(_TOWN_COORDINATES)
        lat += self.random.randint(-2, 2) * 0.0006
        lon = (
            lon + self.random.randint(-2, 2) * (40 if lat > 89 else 0.0007) + 180
        ) % 360 - 180
        return {
            "row_id": f"R{parcel_id}",
            "import_parcel_id": parcel_id,
            "unformatted_assessor_parcel_number": f"p-{self.random.randint(1, 300)}",
            "property_full_street_address": f"{self.random.randint(1, 9)} {self.random.choice(_STREETS)}",
            "property_zip": (
                "32003" if parcel_id == HOT_PARCEL else self.random.choice(_ZIPS)
            ),
            "property_address_latitude": f"{lat:.6f}",
            "property_address_longitude": f"{lon:.6f}",
            "property_address_census_tract_and_block": f"1400101000{self.random.randint(0, 9)}1000",
        }

    def _described(self, parcel: dict) -> dict:
        address = parcel["property_full_street_address"]
        latitude = parcel["property_address_latitude"]
        typos = [
            address.lower(),
            address.replace(" ", "  "),
            address[:-1],
            f"{address}XYZ",
            address.replace("A", "Á"),
        ]
        variants = {
            "import_parcel_id": ["007", "", str(self.random.randint(1, 90))],
            "unformatted_assessor_parcel_number": [
                parcel["unformatted_assessor_parcel_number"].upper(),
                "--",
            ],
            "property_zip": _BAD_ZIPS + _ZIPS,
            "property_address_latitude": [
                latitude.rstrip("0"),
                f"{latitude[:-1]}7",
                "0",
                "91",
                "north",
            ],
        }
        noisy_parcel = {
            name: self._mostly(value, variants.get(name, ["0"]))
            for name, value in parcel.items()
        }
        address_variant = self.random.choice([address, self.random.choice(typos)])
        return noisy_parcel | {
            "property_full_street_address": self._mostly(
                address_variant, _EDGE_CASE_TEXTS
            )
        }

    def _assessment(self, parcel: dict) -> dict:
        tract_fields = {
            "census_tract": self._code("0100.01", "0100.02"),
            "county": self._code(*_EDGE_CASE_TEXTS),
        }
        return self._described(parcel) | self._taxed() | tract_fields

    def _past_year(self, parcel: dict) -> dict:
        noisy_parcel = self._described(parcel)
        location_fields = {
            name: noisy_parcel[name] for name in ("import_parcel_id", "property_zip")
        }
        return (
            location_fields
            | self._taxed()
            | {"assessed_value": self._number(1, 90, 1000)}
        )

    def _taxed(self) -> dict:
        return {
            "fips": self._code("07001", "14001"),
            "tax_amount": self._number(1, 40, 100),
            "tax_year": self._mostly(
                str(self.random.randint(2008, 2013)), ["1699", "2100", "20XX", "2010.0"]
            ),
            "lot_size_acres": self._code("0.25", "0.25", "0.250", "1.5"),
            "no_of_buildings": self._code("1", "1", "1", "2"),
        }

    def _building_key(self, parcel: dict) -> dict:
        return {
            "row_id": self._mostly(parcel["row_id"], ["0"]),
            "building_or_improvement_number": self._code(1, 1, 2),
        }

    def _building(self, parcel: dict) -> dict:
        return self._building_key(parcel) | {
            "total_bedrooms": self._number(1, 5),
            "total_calculated_bath_count": self._number(1, 4),
            "year_built": self._mostly(
                self.random.choice(["1959", "1960", "1989", "1990", "2011"]),
                ["0", "19XX"],
            ),
            "effective_year_built": self._code("2010", "2012", None),
            "property_land_use_stnd_code": self._code("RS10", "RC20", "unknown"),
            "building_area_sq_ft": self._number(5, 30, 100),
        }

    def _garage(self, parcel: dict) -> dict:
        area = self._code("240", "400", None)
        cars = self._code("1", "2", None)
        size_fields = {"garage_area_sq_ft": area, "garage_no_of_cars": cars}
        return (
            self._building_key(parcel)
            | size_fields
            | {"garage_stnd_code": self._code("GR", "CP", "", None)}
        )

    def _pool(self, parcel: dict) -> dict:
        values = {
            "pool_stnd_code": self._code("PL", "SP", None),
            "pool_size": self._code("15X30", "450", None),
        }
        return self._building_key(parcel) | values

    def _assessor_sale(self, parcel: dict) -> dict:
        return {
            "row_id": self._mostly(parcel["row_id"], ["0"]),
            "sale_seq_num": self._code(1, 2),
            "sales_price_amount": self._price(),
            "recording_date": self._mostly(str(self._day()), _BAD_DATES),
            "document_date": self._mostly(str(self._day()), _BAD_DATES),
        }

    def _document(self, trans_id: int) -> dict:
        recording_date = self._day()
        return {
            "trans_id": self._mostly(
                str(trans_id), [f"0{trans_id}", f"T{trans_id}", f"{trans_id:019d}"]
            ),
            "fips": self._code("07001", "14001", "14001"),
            "state": self._code("XM", "QV"),
            "recording_date": self._mostly(str(recording_date), _BAD_DATES),
            "sales_price_amount": self._price(),
            "sales_price_amount_stnd_code": self._code("DC", "NM", None),
            "data_class_stnd_code": self._mostly(
                self.random.choice("DDDDDMF"), ["d", "D ", "F", "F"]
            ),
            "loaded_at": self._moment(
                recording_date + timedelta(self.random.choice([0, 2, 30, 31, 400]))
            ),
        }

    def _property(self, document: dict) -> dict:
        parcel = (
            self.parcels[0]
            if self.random.random() < 1 / 3
            else self.random.choice(self.parcels)
        )
        noisy_parcel = self._described(parcel)
        del noisy_parcel["row_id"]
        week = timedelta(days=7)
        delay = self.random.choice(
            [
                timedelta(0),
                timedelta(minutes=5),
                week,
                -week,
                week + timedelta.resolution,
            ]
        )
        document_fields = {
            "trans_id": document["trans_id"],
            "loaded_at": document["loaded_at"] + delay,
        }
        return (
            noisy_parcel
            | document_fields
            | {"property_sequence_number": self._code(1, 2)}
        )

    def _day(self) -> date:
        """Return a random date, biased toward ties and the exact boundaries of the queries' time windows."""
        offset = self.random.randint(0, 20) * 73 + self.random.choice(
            [0, 0, 1, 14, 15, 30, 31]
        )
        return date(2009, 1, 1) + timedelta(offset)

    def _moment(self, day: date) -> datetime:
        return datetime(
            day.year, day.month, day.day, self.random.choice([0, 2, 23]), 30
        )

    def _price(self) -> str | None:
        return self._mostly(
            self._number(1, 60, 5000),
            ["1000", "1000.00", "999.99999999", "1", "999999999999"],
        )

    def _number(self, low: int, high: int, multiplier: int = 1) -> str | None:
        return self._mostly(
            f"{self.random.randint(low, high) * multiplier}{self.random.choice(['', '.00'])}",
            _BAD_NUMBERS,
        )

    def _code(self, *codes):
        return self._mostly(self.random.choice(codes), codes)

    def _mostly(self, value, edge_cases):
        """Return ``value`` (88% of the time), a random edge case (8%) or null (4%)."""
        rand = self.random.random()
        return (
            value
            if rand < 0.88
            else self.random.choice(edge_cases) if rand < 0.96 else None
        )

    def _shuffled(self, rows: list[dict]) -> list[dict]:
        return self.random.sample(rows, len(rows))
