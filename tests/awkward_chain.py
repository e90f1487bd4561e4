"""Synthetic retail chain in which every store is an edge case. All corrupt rows and files are test-only data."""

import numpy as np

from tests.support import day, days, on, make_report

SALES_HEADER = (
    "Store,DayOfWeek,Date,Sales,Customers,Open,Promo,StateHoliday,SchoolHoliday"
)
STORES_HEADER = (
    "Store,StoreType,Assortment,CompetitionDistance,CompetitionOpenSinceMonth,CompetitionOpenSinceYear,"
    "Promo2,Promo2SinceWeek,Promo2SinceYear,PromoInterval"
)
(
    LONG_LIVED,
    FRANCHISE,
    REFITTED,
    FLAT,
    NEVER_OPEN,
    NO_SALES,
    FADING,
    ZERO,
    TWO_POINTS,
) = range(1, 10)
NEGATIVE_ID, HUGE_ID = -70, 2**62
# Boundary values around every minimum series length that a job enforces. The store id is 1000 plus the length.
SERIES_LENGTHS = (
    1,
    2,
    13,
    14,
    19,
    20,
    21,
    27,
    28,
    29,
    31,
    41,
    42,
    55,
    56,
    57,
    140,
    141,
    169,
)
PLANNER_NAMES = (
    "Head_Office",
    "head_office",
    "Zoë",
    ' trial, "blend" \\ ',
    "",
    "two\r\nlines\nhere",
    "#1",
    "null",
)


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = np.random.default_rng(7)
    store_days = _make_store_days(rng)
    store_ids = sorted({row["store"] for row in store_days}) + [404]
    return {
        "store_days": store_days,
        "stores": _make_stores(),
        "day_files": _files(_make_sales_csvs()),
        "store_files": _files(_make_store_csvs()),
        "day_reports": _make_day_reports(rng),
        "planned_days": _make_plan_rows(store_ids),
        "planner_forecasts": _make_planner_forecasts(rng, store_ids),
        "forecast_requests": _make_requests(),
    }


def _make_noisy_day(rng: np.random.Generator, store: int, offset: int) -> dict:
    promo = int(offset // 7 % 2 == 0 and offset % 7 < 5)
    sales = int(1000 + 90 * (offset % 7) + 300 * promo + rng.normal(0, 60))
    row = day(
        store,
        offset,
        sales,
        customers=sales // 9,
        promo=promo,
        school_holiday=int(offset // 10 % 4 == 0),
    )
    dirty_values = {
        "sales": (None, 0, -40, sales * 10),
        "customers": (None, -1),
        "open": (None, 0, 2),
        "promo": (None, 2),
        "school_holiday": (None, 2),
        "day_of_week": (None, 0, 7),
        "state_holiday": (None, "", "a", " a", "B", "0.0"),
    }
    return row | {
        name: values[rng.integers(len(values))]
        for name, values in dirty_values.items()
        if rng.random() < 0.06
    }


def _make_store_days(rng: np.random.Generator) -> list[dict]:
    offsets_by_store = {
        LONG_LIVED: [
            offset
            for offset in range(-620, 180)
            if offset % 7 != 6 and not -300 <= offset < -230
        ],
        FRANCHISE: list(range(180)) * 6,
        REFITTED: [*range(40), *range(54, 60), *range(73, 90), *range(130, 180)],
        NEGATIVE_ID: range(-20, 70),
        HUGE_ID: [0, 1, 2, *range(50, 70)],
    }
    rows = [
        _make_noisy_day(rng, store, offset)
        for store, offsets in offsets_by_store.items()
        for offset in offsets
    ]
    rows += [day(REFITTED, offset, 0, open=0) for offset in range(100, 110)]
    rows += days(FLAT, [500] * 100) + days(ZERO, [0] * 70) + days(NO_SALES, [None] * 5)
    rows += [day(NEVER_OPEN, offset, 0, open=0) for offset in range(175, 190)]
    rows += days(
        FADING, [900 - 10 * offset + int(rng.integers(30)) for offset in range(110)]
    )
    rows += [
        day(TWO_POINTS, 0, -30, promo=None, customers=None),
        day(TWO_POINTS, 90, 60, school_holiday=None),
    ]
    for length in SERIES_LENGTHS:
        rows += days(1000 + length, rng.integers(200, 900, length).tolist())
    rows += [rows[0]] * 300
    return [rows[index] for index in rng.permutation(len(rows))]


def _make_stores() -> list[dict]:
    columns = (
        "store",
        "store_type",
        "assortment",
        "competition_distance",
        "competition_open_since_month",
    )
    columns += ("competition_open_since_year", "promo2", "promo_interval")
    rows = [
        (LONG_LIVED, "a", "a", 100.0, 9, 2013, 1, "Mar,Jun,Sept,Dec"),
        (FRANCHISE, "a", "a", None, None, None, 1, "Jan, Apr,jul,Feb,Feb"),
        (REFITTED, "A", "a", float("nan"), 1, 2030, 0, "Jan,Apr,Jul,Oct"),
        (FLAT, "b", None, 900.5, None, 1901, 1, ""),
        (NEVER_OPEN, "c", "c", 40.0, 2, None, None, "Jan"),
        (NO_SALES, "d", "b", 70.0, None, None, 1, None),
        (FADING, None, "a", 5000.0, 12, 2020, 2, "Jan"),
        (HUGE_ID, "", "ü", 0.0, None, None, 1, "January,Mar"),
        (1028, "c", "a", 250.0, None, None, 0, None),
        (404, "b", "b", 7000.0, None, None, 0, None),
    ]
    return [dict(zip(columns, row)) for row in rows]


def _files(contents: list[str | None]) -> list[dict]:
    return [
        {"file_id": file_id, "file_name": f"{file_id}.csv", "content": text}
        for file_id, text in enumerate(contents)
    ]


def _make_sales_csvs() -> list[str | None]:
    valid_line = "1,4,2019-02-28,9226,870,1,0,0,0"
    numbers = (
        "many",
        "1.5",
        " 7",
        "+7",
        "-",
        "1e3",
        "٣",
        "9223372036854775807",
        "9223372036854775808",
        "-0007",
    )
    dates = (
        "2019-02-30",
        "2019-2-3",
        "0000-01-01",
        "2019-02-28 ",
        "2019-02-28T00",
        "",
        "2020-02-29",
    )
    dirty_lines = [
        valid_line,
        valid_line,
        "",
        "1,4",
        valid_line + ",0",
        SALES_HEADER,
        "#" * 3000,
        " ",
        ",,,,,,,,",
        valid_line[1:],
        valid_line + "\r",
    ]
    dirty_lines += [f"2,4,2019-02-27,5,{number},1,0,a,0" for number in numbers]
    dirty_lines += [f"3,4,{date},5,1,1,0,0,0" for date in dates] + [
        "4,2147483648,2019-01-01,5,1,1,0,0,0"
    ]
    note = '"' + 'till ""2"" down, ß ' * 4000 + '"'
    return [
        "\n".join([SALES_HEADER, *dirty_lines]) + "\n",
        '\N{BYTE ORDER MARK}"Date","Store","Sales"\r\n"2019-01-31","2",""\r\n\r\n2019-03-01,9,4',
        f'Note,Store,Date,StateHoliday,Store\n{note},1,2018-12-31," a,""b""",x\n,1,2018-12-30,"",\n',
        "store,Date\n1,2019-01-01\n",
        f"\n{SALES_HEADER}\n7\n",
        f"{SALES_HEADER}\n{valid_line}\r",
        f"{SALES_HEADER}\n{valid_line}\n",
        f"{SALES_HEADER}\n{valid_line}\n",
        SALES_HEADER,
        "",
        None,
    ]


def _make_store_csvs() -> list[str | None]:
    lines = [
        '1,a,c,4580,9,2015,1,4,2017,"Jan,Apr"',
        '1, A ,é,120.25,,,1,,,"Feb,Dec"',
        '2,b,a,,,,0,,,""',
    ]
    lines += [",a,a,1,,,0,,,"]
    lines += [
        f"3,a,a,{distance},,,0,,," for distance in ("NaN", "1e3", "5.", ".5", "-12")
    ] + ["4,a,a,1,,,1,,,Jan,Apr"]
    return [
        "\n".join([STORES_HEADER, *lines]),
        'PromoInterval,Store,Promo2\r\n"Feb, May",3,1\r\n',
        STORES_HEADER,
        None,
    ]


def _make_day_reports(rng: np.random.Generator) -> list[dict]:
    reported_days = [
        _make_noisy_day(rng, store, int(offset))
        for store in (LONG_LIVED, FRANCHISE, REFITTED)
        for offset in rng.integers(140, 200, 50)
    ]
    reported_days += [day(404, offset, 50 + offset % 7) for offset in range(-900, 200)]
    reported_days += [
        day(1001, 0, 0, open=0),
        day(None, 3),
        day(FLAT, None),
        day(None, None),
        day(NEVER_OPEN, 180, 12),
    ]
    rows = [
        make_report(report_id, int(rng.integers(4)) * 400, row)
        for report_id, row in enumerate(reported_days)
    ]
    rows += rows[::9] + rows[-4:]
    return [rows[index] for index in rng.permutation(len(rows))]


def _make_plan_rows(store_ids: list[int]) -> list[dict]:
    variants = (
        {},
        {"promo": 1},
        {"promo": None, "school_holiday": None},
        {"open": 0},
        {"open": None},
    )
    rows = [
        day(store, offset, **v)
        for store in store_ids
        for offset in (-700, 9, 30, 180, 200)
        for v in variants
    ]
    return [{"plan_id": plan_id, **row} for plan_id, row in enumerate(rows)]


def _make_planner_forecasts(
    rng: np.random.Generator, store_ids: list[int]
) -> list[dict]:
    rows = []
    for store in store_ids:
        for offset in (0, 20, 45, 60, 95, 150, 165, 172, 179, 185):
            shared_forecast = float(rng.integers(-200, 3000)) / 2
            for index, model in enumerate(PLANNER_NAMES):
                model_forecast = (
                    (None, float("nan"))[offset % 2]
                    if rng.random() < 0.05
                    else rng.uniform(-50, 2000)
                )
                forecast = model_forecast if index > 1 else shared_forecast
                rows.append(
                    {
                        "store": store,
                        "model": model,
                        "date": on(offset),
                        "forecast": forecast,
                    }
                )
    return rows + rows[::5]


def _make_requests() -> list[dict]:
    models = (
        "seasonal_naive",
        "holt_winters",
        "sarima",
        "trend_seasonal",
        "boosted_trees",
        "Sarima",
        " sarima",
        None,
    )
    stores = (None, LONG_LIVED, NEVER_OPEN, 404, 1001, 1013, 1014, 1027, 1028, 1029)
    requests = [
        (store, model, horizon)
        for store in stores
        for model in models
        for horizon in (None, 6, 7, 7, 180, 181)
    ]
    timestamp = make_report(0, 0, {})["sent_at"]
    return [
        {
            "request_id": request_id,
            "requested_at": timestamp,
            "store": store,
            "model": model,
            "horizon": horizon,
        }
        for request_id, (store, model, horizon) in enumerate(requests)
    ]
