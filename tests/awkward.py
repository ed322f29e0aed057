"""Small input tables made up almost entirely of edge cases. All data, including the corrupted text, is synthetic."""

import json
import math
import random
from datetime import date, datetime

from tallyhall.plans.grants import ART_FORMS
from tallyhall.plans.programme import FUNNEL_STAGES, SHIFT_MEASURES
from tallyhall.plans.scorecards import KPI_DEFINITIONS, CELL_REQUESTS
from tallyhall.settings import GRANTS, PLATFORMS, Cell
from tests.support import xlsx

_DEFINED_CELLS = [
    Cell(kpi.theme, metric)
    for kpi in KPI_DEFINITIONS
    for metric in (kpi.metric, *kpi.aliases)
]
PROGRAMMES = [1, 1, 2, -3, 2**40]
COUNTS = [None, 0, 1, 2, 7, -4, 3 * 2**31]
AMOUNTS = [
    None,
    math.nan,
    0.0,
    -0.0,
    0.1,
    0.2,
    0.7,
    0.5,
    -1.5,
    30.0,
    1150.0,
    99_000.0,
    4e9,
]
DAYS = [
    None,
    date(2021, 12, 31),
    date(2022, 11, 4),
    date(2022, 11, 5),
    date(2022, 12, 3),
    date(2023, 1, 1),
]
DAYS += [
    date(2023, 3, 26),
    date(2023, 8, 31),
    date(2023, 9, 1),
    date(2024, 1, 25),
    date(2024, 2, 29),
]
TIMESTAMPS = [
    datetime(2020, 12, 31, 23, 59, 59, 999_999),
    datetime(2021, 1, 1),
    datetime(2022, 11, 10, 23, 59),
]
TIMESTAMPS += [
    datetime(2022, 11, 11),
    datetime(2023, 3, 26, 1, 30, 0, 7),
    datetime(2023, 7, 1),
    datetime(2024, 1, 31),
]
TIMESTAMPS += [datetime(2024, 1, 31, 12)]

WARDS = [
    "Ash and Elm",
    "Mill North",
    "Mill South",
    "Mill",
    "Côte d'Or",
    "Fernleybay",
    "Fernleybax",
    "---",
]
WARD_CODES = ["W0", "W1", "W2", "W3", "W5", "w1", " W1", "UNKNOWN", "", None]
FREE_TEXT_WARDS = [
    *WARDS,
    "Ash & Elm",
    "ELM and ash ",
    "mill",
    "North",
    "Fernleyba",
    "Frenleybay",
    "zzz",
    "",
    "祭",
]
SCHOOLS = [
    "Oak Lane Academy",
    "OAK LANE ACADEMY",
    "Oak Lane Academi",
    "St B's",
    'The "Old", School',
    "École Rive",
]
SCHOOLS += [
    "Back\\slash School",
    "Pine Infant & Nursery School",
    "Never Visited",
    "Lapsed School",
    "Undated School",
]
FREE_TEXT_SCHOOLS = [
    *SCHOOLS[:8],
    "oak lane academy",
    "Oak Lane Acadmey",
    "Academy",
    "Pine Infant and Nursery School",
]
FREE_TEXT_SCHOOLS += [
    "Oak Lane Academx",
    " St B's ",
    "",
    "None",
    "two\r\nlines",
    "Nursery School Pine",
    "#1",
]
MALFORMED_LISTS = [
    None,
    "[]",
    " [ ] ",
    "[None]",
    "",
    "[,]",
    "['cut",
    "['a' 'b']",
    "[Nonesuch]",
    "['a',,]",
    "Mill",
    "[1]",
]

HEADLINES = [
    None,
    "",
    " ",
    "Fair opens",
    " FAIR\u00a0 opens\t",
    'Say "hi", \\ then\nleave',
    "É🎪",
    "é🎪",
    "x" * 5000,
]
HEADLINES += ["～", "a\rb", "#tag", '"']
MEDIA = [
    None,
    "",
    "Online",
    "Online ",
    " Online",
    "Pdf",
    "Newspaper",
    "Broadcat",
    "Newletter",
    "print",
]
TAGS = [
    None,
    "",
    ";",
    "Local",
    "Local;Local",
    "\u00a0National\t; Regional ",
    "local",
    "Unknown;Art",
    "International;",
]

CELLS = [
    None,
    None,
    "",
    " ",
    "0",
    "1",
    "2",
    "3",
    "6",
    "9",
    "12",
    " 7\t",
    "2.5",
    "-2",
    "+3",
    ".5",
    "6.",
    "1e2",
    "0.25",
]
CELLS += [
    "1,000",
    "5d",
    "NaN",
    "Infinity",
    "1e999",
    "0x10",
    "£250",
    "１２",
    "4\n",
    "\u00a04",
    "12500.0625",
    "-",
    "1e",
]
LABELS = [
    *_DEFINED_CELLS,
    *CELL_REQUESTS,
    ("WORKFORCE\u00a0", " TOTAL\t"),
    ("Workforce", "Artists"),
    ("", ""),
]
LABELS += [
    (None, "Orphan"),
    ("BIDS", None),
    (None, None),
    ("007", "a,b"),
    ("007", "a b"),
    ("007", "total"),
]
LABELS += [
    ('Q: "a", b=%/é', 'Say "x"\ny'),
    ("LONG " * 70, "🎪"),
    ("LONG " * 70, "～"),
    ("(FUNDED)", "x"),
]
LABELS += [
    ("- APPLIED", "x"),
    ("ADVICE", "Sessions offerd"),
    ("ADVICE", "Sesions offerd"),
    ("ADVICE", "???"),
]
LABELS += [
    (f"ART FORM ({stage})", form)
    for stage in ("APPLIED", "FUNDED")
    for form in ART_FORMS.values()
]
LABELS += [
    (theme, age)
    for theme in ("AGE (APPLIED)", "AGE - FUNDED ")
    for age in ("Young", "Old", "old", "")
]
LABELS += [
    (theme, ward) for theme in GRANTS.ward_themes[1:] for ward in FREE_TEXT_WARDS
]

EVENT_EXTRACTS = [
    "",
    "date,events,attendances",
    '\ufeff\r\nattendances,"date",events\r\n\r\n 5 , 2023-01-31 ,-0\r\n1,2023-02-30,2\r\n,,\r\n"1,000",2023-1-5,+3',
    'date,remark,events,events\n2024-02-29,"a ""b"",\n\nc",9223372036854775807,1\n2023-01-01,6" nail,"7",2\n \n""\n',
    'events,date,attendances\n9223372036854775808,,1\n1\n1,2023-01-01,2,3\n１,2023-01-01, \n2,2023-01-02,"cut\noff',
]
TICKET_EXTRACTS = {
    "extracts/2024-07/b1/tickets_by_ward.csv": 'ward_code,orders,tickets\n W1 ,1,"1,200"\n,n/a,3\nW2\nW2\nW1,2,5\n',
    "extracts/2024-07/b 2/tickets_by_ward.tsv": 'tickets\tward_code\r\n4\t"a\tb"\r\n5\ta,b\r\n6\tW1\r\n',
    "extracts/007/b3/tickets_by_ward.dat": "\ufeffward_code\torders\ttickets\nW3\t-1\t2",
    "extracts/2024-07/b4/tickets_by_ward.csv": "",
    "extracts/2024-07/b1/tickets_by_ward.csv.bak": "ward_code,orders,tickets\nW1,1,1",
    "old/extracts/2024-07/b1/tickets_by_ward.csv": "ward_code,orders,tickets\nW1,1,1",
    "extracts/2024-07/tickets_by_ward.csv": "ward_code,orders,tickets\nW1,1,1",
}
OVERRIDES = [
    "title,value\nTotal events,1\nTotal events,2\nTotal events,tbc\n,5\ntotal events,3",
    'value,title\r\n 4 ,Total events\r\n-6,"Guests, invited"\r\n7,Unique schools,extra\r\n',
    "title,value\nTotal editorial articles,0\nTotal confirmed volunteers,",
]
_GRID = {
    f"W{n}": {"n": name, "q": q, "r": r}
    for n, (name, q, r) in enumerate(zip(WARDS, (0, 1, 1, 2, 9), (-1, 0, -2, 0, 9)))
}
LAYOUTS = [
    json.dumps(
        {
            "layout": "odd-r",
            "hexes": _GRID
            | {"X": {"n": '🎪é"x', "q": 3, "r": 0}, "Y": {"q": 4}, "Z": {}},
        },
        indent=1,
    ),
    json.dumps(
        {
            "hexes": _GRID
            | {
                "A": {"q": 1, "r": -1, "label": "", "colour": "#fff"},
                "B": {"q": 9, "r": 9},
            },
            "layout": "",
        }
    ),
    '{"layout": "odd-r", "hexes": {"W1": {"n": "first", "q": 0, "r": 0}, "W1": {"n": "ab", "q": 5, "r": 5}}}',
    '{"layout": "odd-r", "hexes": {}}',
    '{"layout": "odd-r", "hexes": {"W1": {"q": 0, "r": 0}, "W2": {"q"',
    '{"layout": "odd-r", "hexes": {"W1": {"q": 0, "r": 0}}',
    '{"layout": "odd-r", "hexes": {"W1": {"q": 0, "r": 0}}} junk',
    '{"layout": "odd-r", "hexes": {"W1": {"q": 0, "r": 0}}}}',
    "",
]


def _generate_rows(rng, num_rows, **pools):
    return [
        {name: rng.choice(pool) for name, pool in pools.items()}
        for _ in range(num_rows)
    ]


def _with_duplicates(rows):
    return rows + rows[::7]


def _generate_list_strings(rng, names):
    list_strings = [
        repr(rng.choices([*names, None], k=rng.choice([1, 1, 2, 3]))) for _ in range(70)
    ]
    return (
        MALFORMED_LISTS
        + list_strings
        + [f" {text[:-1]} , ]\n" for text in list_strings[:5]]
    )


def _generate_school_events(rng):
    entries = _generate_rows(
        rng,
        160,
        programme_id=PROGRAMMES,
        event_date=DAYS,
        activity=[None, "", "trip"],
        pupil_count=[*AMOUNTS, math.inf],
        school_count=COUNTS,
        school_list=_generate_list_strings(rng, FREE_TEXT_SCHOOLS),
        ward_list=_generate_list_strings(rng, FREE_TEXT_WARDS),
    )
    entries.append(
        {
            "programme_id": 9,
            "event_date": date(2023, 8, 31),
            "school_list": "['Lapsed School'] ",
        }
    )
    entries.append(
        {"programme_id": 9, "school_list": "['Undated School', 'Undated School']"}
    )
    return [
        {**entry, "entry_id": entry_id, "logged_at": rng.choice(TIMESTAMPS)}
        for entry_id, entry in enumerate(_with_duplicates(entries))
    ]


def _generate_media(rng):
    pools = {
        "programme_id": PROGRAMMES,
        "news_date": [None, *TIMESTAMPS],
        "news_headline": HEADLINES,
        "outlet": [
            None,
            "",
            "Post",
            "Post",
            "Post",
            "Post",
            "post",
            "Écho",
            "Star",
            "Mail",
            "🎪",
            "～",
        ],
        "medium": MEDIA,
        "custom_tags": TAGS,
        "audience_reach": AMOUNTS,
    }
    versions = _generate_rows(
        rng, 400, article_id=range(200), loaded_at=TIMESTAMPS, uv=AMOUNTS, **pools
    )
    current = list(
        {(row["article_id"], row["loaded_at"]): row for row in versions}.values()
    )
    return _with_duplicates(current), _with_duplicates(
        _generate_rows(rng, 300, page_ref=[None, "", "p. 1"], **pools)
    )


def _generate_sheet(rng):
    labels = rng.choices(LABELS, k=rng.choice([2, 40, 260]))
    return [[*label, *rng.choices(CELLS, k=4)] for label in labels] + [[None] * 6]


def _generate_grant_rows(rng):
    columns = ["theme", "metric", "period_1", "period_2", "period_3", "period_4"]
    rows = []
    for workbook_id, (return_id, timestamp_index) in enumerate(
        [(1, 3), (1, 1), (1, 3), (2, 0), (3, 0), (4, 1), (4, 0)]
    ):
        workbook = {
            "workbook_id": workbook_id,
            "return_id": return_id,
            "programme_id": return_id % 2,
            "saved_at": TIMESTAMPS[timestamp_index],
        }
        for sheet in rng.sample([*GRANTS.sheets, "Ember 2024 "], 6):
            rows += [
                {**workbook, "sheet": sheet, "row_no": n, **dict(zip(columns, row))}
                for n, row in enumerate(_generate_sheet(rng), 2)
            ]
    workbook_without_metrics = {
        "workbook_id": 7,
        "return_id": 3,
        "programme_id": 1,
        "saved_at": TIMESTAMPS[5],
        "sheet": "Notes",
    }
    return [
        *rows,
        {**workbook_without_metrics, "row_no": 2},
        {**workbook_without_metrics, "sheet": "More", "row_no": 2, "notes": ""},
    ]


def _generate_source_files(rng):
    header = ["THEME", "METRIC", "PERIOD 1", "PERIOD_2", "PERIOD 3 (Q3)", "PERIOD 4"]
    workbooks = [
        xlsx(
            {
                name: [header, *_generate_sheet(rng)]
                for name in [*GRANTS.sheets[n:], "Notes"]
            }
        )
        for n in range(3)
    ]
    workbooks += [
        workbooks[0][:-40],
        b"",
        xlsx({"Ember 2024": [["THEME", "Metric", "PERIOD"], ["A", "b", "1"]]}),
    ]
    contents = {
        f"workbooks/2024-07/b{n}/grant stats.xlsx": content
        for n, content in enumerate(workbooks)
    }
    text_files = TICKET_EXTRACTS | {
        f"extracts/2024-07/b{n}/events_by_date.csv": text
        for n, text in enumerate(EVENT_EXTRACTS)
    }
    text_files |= {
        f"settings/2024-07/b{n}/overrides.csv": text
        for n, text in enumerate(OVERRIDES * 4)
    }
    text_files |= {
        f"layouts/2024-07/b{n}/wards.hexjson": text
        for n, text in enumerate(LAYOUTS + LAYOUTS[:2] * 2)
    }
    contents |= {path: text.encode() for path, text in text_files.items()}
    metadata_rows = _generate_rows(
        rng, len(contents), programme_id=[1, 1, 2, 77], modified_at=TIMESTAMPS[:2]
    )
    return [
        {**metadata, "file_id": file_id, "file_path": path, "file_bytes": content}
        for file_id, (metadata, (path, content)) in enumerate(
            zip(metadata_rows, contents.items())
        )
    ]


def generate_edge_case_tables(seed=1):
    rng = random.Random(seed)

    def generate_rows_with_counts(num_rows, names, **pools):
        return _with_duplicates(
            _generate_rows(
                rng,
                num_rows,
                programme_id=PROGRAMMES,
                **pools,
                **dict.fromkeys(names, COUNTS),
            )
        )

    current, historic = _generate_media(rng)
    school_wards = _generate_rows(
        rng,
        len(SCHOOLS),
        ward_code=WARD_CODES,
        ward_name=[None, "", "Ash & Elm", *WARDS[:3]],
    )
    school_wards[:3] = [{"ward_code": "W0", "ward_name": WARDS[0]}] * 3
    shift_columns = [
        *SHIFT_MEASURES,
        *(f"cumulative_{name}" for name in SHIFT_MEASURES),
    ]
    social_columns = [
        "audience_last",
        "engagements_total",
        "audience_gained_total",
        "impressions_total",
    ]
    social_pools = {
        "account_id": range(9),
        "platform": [*PLATFORMS, "all", "Twitter"],
        "loaded_at": TIMESTAMPS[:3],
    }
    return {
        "wards": [
            {"wd21cd": f"W{n}", "wd21nm": name, "line_no": (8 - n) // 2}
            for n, name in enumerate(WARDS)
        ],
        "schools": [
            {"school_name": name, **ward} for name, ward in zip(SCHOOLS, school_wards)
        ],
        "school_events": _generate_school_events(rng),
        "events_by_ward": generate_rows_with_counts(
            40, ["event_count", "in_person", "online"], ward_code=WARD_CODES
        )
        + [{"programme_id": 8}],
        "volunteers_by_ward": generate_rows_with_counts(
            40, [*FUNNEL_STAGES, "rejected"], ward_code=WARD_CODES
        )
        + [{"programme_id": 8}],
        "tickets_by_date": generate_rows_with_counts(
            60, ["order_count", "ticket_count"], venue_id=range(8), event_date=DAYS
        ),
        "volunteer_shifts": generate_rows_with_counts(
            40, shift_columns, team_id=range(12), week_ending=DAYS[:5]
        ),
        "social_weekly": generate_rows_with_counts(
            150, social_columns, week_ending=DAYS, **social_pools
        ),
        "media_current": current,
        "media_historic": historic,
        "grant_rows": _generate_grant_rows(rng),
        "source_files": _generate_source_files(rng),
    }
