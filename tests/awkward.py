"""Small synthetic tables of dirty data: nulls, ties, duplicates, key collisions, extreme values.

Values are sampled from short lists, so keys collide far more often than in real data.
"""

from datetime import date, datetime
from random import Random
from lotwatch.schemas import Schema
from tests.support import days_ago

_MAX_BIGINT = 2**63 - 1
_AGES = (
    -400,
    0,
    1,
    2,
    4,
    5,
    28,
    29,
    31,
    32,
    90,
    91,
    92,
    180,
    181,
    183,
    272,
    400,
    912,
    913,
    1824,
)
_DATES = [*map(days_ago, (*_AGES, 1825, 2500)), date(1582, 10, 10), date(9999, 1, 31)]
_TIMESTAMPS = [datetime(2018, 11, 4, 0, 30), datetime(2024, 6, 1, 8, 0, 0, 123456)]
_NUMBERS = [1, 7923, 93995, 125824, _MAX_BIGINT, -_MAX_BIGINT - 1, *range(93996, 94300)]
_VENDORS = [
    *["Acme Mold Ltd"] * 6,
    "\tAcme Mold Ltd\u3000",
    "acme mold ltd",
    "Acme Molds Ltd",
]
_VENDORS += ["Acme Mole Ltd", "C", "BC", "None", "", "S1", "\uff5e", "\U0001f3ed"]
_ITEMS = [*["X"] * 5, " x\xa0", "AB", "A", "12", "00012", "١٢", "none", "nan", " "]
_CODES = [
    "Functional",
    "Functional",
    "functional",
    "Visual",
    " Visual\n",
    "Labeling",
    "",
    "a|b",
]
_TEXTS = [
    'Seal "leaks", badly\\',
    "Cap jams.\r\nTip is bent.",
    "",
    " ",
    "表面 划痕",
    "#1\r",
]

_VALUES_BY_COLUMN = {
    "id": _NUMBERS,
    "inspection_number": _NUMBERS[:120],
    "po_number": [" PO1", "", *(f"PO{n}" for n in range(150))],
    "lot_number": ["MIXED", "", *["L1"] * 20, *(f'L"{n}' for n in range(40))],
    "vendor_code": ["S1", "S1", "S1", "S2", " s2", "S3", ""],
    "supplier_number": ["S1", "S1", "S2", ""],
    "vendor": _VENDORS,
    "supplier_name": _VENDORS,
    "division": ["11", "Division 11", "Division 11/Division 14", "division 14"],
    "inspector": ["Ana", "Ana", "Bo", "Cy Quorvane", "cy quorvane"],
    "inspector_name": ["Ana", "Ana", "Bo", "Cy Quorvane", "cy quorvane"],
    "item_number": _ITEMS,
    "part_number": _ITEMS,
    "material_number": ["x", "X ", "12", "AB", "none", "Z"],
    "product_family": ["Gloves", " gloves", "Drapes", " ", "nan"],
    "qty_ea": [0, -5, 10, 100, 2**40],
    "total_quantity_received": [0, -5, 10, _MAX_BIGINT],
    "results": [*"AAAAAAAAAAAARRRRGGW", "a", "A ", "Hold"],
    "result": [
        "PASS",
        "PASS",
        "FAIL",
        "FAIL",
        "PENDING",
        "PENDING",
        "CANCELLED",
        "Pass",
    ],
    "re_inspection": ["No", "No", "No", "Yes", "yes"],
    "reject_code": _CODES,
    "path": ["QIM", "QIM-2", "QIM ", "qim", "Lists/QIM"],
    "manufacturing_year": [*[2023] * 8, 23, 1000, 9999, 10000],
    "manufacturing_month": [*[2] * 8, 12, 0, 13],
    "ncmr_number": [" N1", *(f"N{n}" for n in range(12))],
    "defect_code": [
        "Visual, Functional",
        "a Visual b\r\nc",
        "Minor Packaging/Labeling\n",
        *_CODES,
    ],
    "disposition_type": [
        "Return to Supplier",
        "Accept As Is",
        "Forward to QA",
        "Scrap",
    ],
    "current_phase": ["Completed", "Verification", "Draft", "completed"],
    "exported_on": list(map(days_ago, (0, 3, 7, 63, 182, 183, 400))),
}
_VALUES_BY_TYPE = {"string": _TEXTS, "date": _DATES, "timestamp_ntz": _TIMESTAMPS}
_ROW_COUNTS = {
    "inspection_history": 700,
    "inspection_status": 400,
    "product_family_map": 12,
}


def _generate_records(schema: Schema, size: int, rng: Random) -> list[dict]:
    def sample_value(name: str, dtype: str) -> object:
        if name != "exported_on" and rng.random() < 0.08:
            return None
        return rng.choice(_VALUES_BY_COLUMN.get(name) or _VALUES_BY_TYPE[dtype])

    dtypes = {name: dtype for name, dtype in schema.types.items() if name != "seq"}
    records = [
        {name: sample_value(name, dtype) for name, dtype in dtypes.items()}
        for _ in range(size)
    ]
    for original in rng.choices(records, k=size // 3):
        name = rng.choice(list(dtypes))
        records += [original, {**original, name: sample_value(name, dtypes[name])}]
    rng.shuffle(records)
    seq_values = rng.sample(range(3 * len(records)), len(records))
    return [
        {**record, "seq": seq} for record, seq in zip(records, seq_values, strict=True)
    ]
