"""Generate test tables by sampling from lists of edge-case values.

All data is synthetic, and much of the text is intentionally malformed. The lists are
short, so ties and duplicate keys are common.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import write_table

INT_MAX = 2**31 - 1
# In New York, clocks skip from 02:00 to 03:00 on this day.
DST_TRANSITION = datetime(2025, 3, 9, 2, 29, 59, 999999)

TITLES = [
    *(
        "The Quay (1995)",
        "the quay (1995)",
        "THE QUAY (1989) (2001)",
        "Été (1990) ",
        "Ode (n.d.)",
    ),
    *(
        "Other (1234567890)",
        "(7)",
        "Bathe (2000)\n",
        'The "Q"::x (1999)',
        "～ (1991)",
        "😀",
    ),
    *("", None),
]
GENRES = [
    "Drama",
    "Drama|Romance",
    "Romance|Romance|",
    "drama|",
    "|",
    "",
    "～|😀",
    None,
]
PAY_TEXTS = [
    *(
        "30-60K",
        "3-5万",
        "1-1.3万·13薪",
        "7.5千-1.3万",
        "1.5-3万/月",
        "15K以上",
        "22.5k以上",
        "8.5千以上",
    ),
    *(
        "4.1-8.2万",
        "12-9K",
        "0-5K",
        "0-0或2.55万以上",
        "1..2-3万",
        ".5-5.万",
        "1.99999999999-3K",
    ),
    *(
        "200-300元/天",
        "10-20元/天",
        "1-500.9元/天",
        "9000-14000元",
        "900-14000元",
        "14000到9000元",
    ),
    *(
        "10 ~ 15 k·17薪",
        "3至5千",
        "499-500K",
        "3000000000-5K",
        "2000000000K以上",
        "１０-１５K",
        "3-5万\n",
    ),
    *("约2千-1万或3-4万", "面议", "", None),
]
CARD_LINES = [
    *(
        "面议",
        "12-18K·13薪",
        "1-2万",
        "200-300元/天",
        "甲城·东区·某路",
        "甲城·",
        "·" + "长" * 29,
        "甲城",
    ),
    *(
        "统招本科",
        "中专",
        "学历不限",
        "1-3年",
        "3-5 年",
        "110年以上",
        "经验不限",
        "无经验",
        "本科\n",
    ),
    *(
        "20-100人",
        "少于20人",
        "7-9人",
        "上市公司",
        "民营",
        "甲乙软件有限公司",
        "丙丁银行",
        "某女士·HR",
    ),
    *("五险一金", "证券/基金", "急", "", None),
]
JOBS = ["分析师", "分析师 ", "校招工程师", "职" * 300, "", None]
COMPANIES = ["甲乙软件有限公司", "丙丁银行", 'AI"医",馆', "ai 店", " ", "", None]
CITIES = ["甲城", "乙城", "未知", "城" * 60, " ", "", None]
QUOTE_NUMBER_STRINGS = [
    *(
        "8.00",
        "8.01",
        "8.16",
        "8.32",
        "7.68",
        "10.005",
        "200",
        "2.675",
        "-1.005",
        "0.00",
        "-0",
    ),
    *(
        "320500000",
        "15000",
        "9999.5",
        "1,024.50",
        "--",
        "1e3",
        "5.",
        " 8",
        "8\n",
        "",
        None,
    ),
]


def write_edge_case_tables(root: Path, seed: int = 7) -> str:
    """Write all edge-case tables under ``root`` and return its path."""
    rng = random.Random(seed)

    def generate_table(
        name: str, num_rows: int, key_col: str | None, /, **choices
    ) -> list[dict]:
        records = [
            {
                column: values() if callable(values) else rng.choice(values)
                for column, values in choices.items()
            }
            for _ in range(num_rows)
        ]
        for record, record_id in zip(
            records, rng.sample(range(-2, num_rows - 2), num_rows)
        ):
            record.update({key_col: record_id} if key_col else {})
        write_table(root, name, records)
        return records

    def sample_values(values: list, min_count: int, max_count: int) -> list:
        return rng.choices(values, k=rng.randint(min_count, max_count))

    def make_text_sampler(values: list[str], sep: str, max_count: int):
        return lambda: (
            sep.join(sample_values(values, 0, max_count))
            if rng.random() < 0.9
            else None
        )

    def make_timestamp_sampler(days: int, null_rate: float = 0.0):
        def sample_timestamp() -> datetime | None:
            offset = timedelta(days=rng.randrange(days), microseconds=rng.randrange(2))
            return None if rng.random() < null_rate else DST_TRANSITION + offset

        return sample_timestamp

    ids = [*range(-2, 20), 10**12, None]
    generate_table("movies", 20, "movie_id", title=TITLES, genres=GENRES)
    generate_table(
        "viewers",
        20,
        "user_id",
        gender=["F", "F", "F", "M", "M", "f", None],
        age=[18, 18, 25, 25, 30, 1, None],
        occupation=[0, 20, 99, None],
        zip_code=["", None],
    )
    generate_table(
        "movie_ratings",
        3000,
        None,
        user_id=[*ids, *[1] * 16],
        movie_id=[*ids, *[2] * 16],
        rating=[1.0, 3.5, 4.0, 5.0, 5.0, 5.5, -1.0, None],
        rated_at=[0, -1, 1741487400, 2**33, None],
    )

    usernames = [f"user{i}" for i in range(12)]
    subjects = ["Mock Test", "mock  test", "Maths", "Maths ", "Art", "Law"]
    generate_table(
        "platform_users",
        12,
        "user_id",
        username=iter(usernames).__next__,
        real_name=["甲", "", "未知姓名", None],
        age=[1, 20, None],
        major=["N/A", None],
        user_type=["学员", "学员", "学员", "老师", None],
    )
    generate_table(
        "subjects",
        8,
        "subject_id",
        subject_name=subjects,
        creator=["user0", None],
        status=["启用", "", None],
        category=["A", None],
    )
    generate_table(
        "study_logs",
        200,
        "study_id",
        title=["MOCK TEST", "moc\N{KELVIN SIGN} test", "mock%"],
        subject_id=[*range(-2, 5), 99, None],
        subject_name=[*subjects, None],
        creator=[*usernames[:6], *["user0"] * 9, "user1 ", "nobody", None],
        create_time=make_timestamp_sampler(40, null_rate=0.1),
        download_count=[INT_MAX, -1, 0, None],
        duration=[INT_MAX, 59, 60, -5, None],
    )
    generate_table(
        "subject_ratings",
        40,
        "rating_id",
        user_id=range(-2, 14),
        subject_id=range(-2, 7),
        rating=[5.0, 5.0, 4.5, 4.0, 3.5, 2.5, None],
        interaction_count=[INT_MAX, -3, None],
        remark=["😀" * 250, " ", "", None],
        created_at=make_timestamp_sampler(2, null_rate=0.2),
    )

    salaries = [0, 9, 10, 11, 250, -30, None]
    benefits = [
        "五险一金",
        "弹性工作不打卡",
        "弹性工作",
        "福利",
        "餐",
        "Gym",
        "gym",
        "/",
        "、",
        "，",
        "+",
        "\t",
    ]
    generate_table(
        "job_listings",
        150,
        "listing_id",
        job_name=JOBS[1:],
        com_name=COMPANIES,
        salary_lower=salaries,
        salary_high=salaries,
        city=CITIES,
        com_type=["互联网/IT", " ", "", "", "", "", None],
        com_size=["20-99人", "", None],
        work_year=["1-3年", "～", "😀", "", None],
        education=["大专", "博士", "高中", " ", "", None],
        job_benefits=make_text_sampler(benefits, "", 9),
    )
    tags = [
        "中技",
        "高中",
        "学历不限",
        "12-13  年",
        "5年以上",
        "2 年 经验",
        "一年以内",
        "11年以内",
        " 在校 ",
        "x",
    ]
    company_details = [
        "软件",
        " ",
        "民营",
        "事业单位",
        "100-499人",
        "少于50人",
        "1-10000人以上",
        "\n",
    ]
    generate_table(
        "job_cards",
        400,
        "card_id",
        board=["a"],
        keyword=["数据", "算法"],
        city=CITIES,
        title=JOBS,
        company=COMPANIES,
        salary_text=PAY_TEXTS,
        area=["东区", "", None],
        tags=make_text_sampler(
            [*tags, *(f"标签{i}" for i in range(40)), "长" * 16], "/", 9
        ),
        com_info=make_text_sampler(company_details, "", 4),
        card_lines=lambda: sample_values(CARD_LINES, 0, 14) or None,
    )

    amounts = [0, 0, -1, 30, 99, 1000, 10**12, None]
    generate_table(
        "credit_accounts",
        120,
        "account_id",
        limit_bal=[-1, 0, 59, 99, None],
        sex=[1, 2, 3, None],
        education=[*range(8), None],
        marriage=[*range(5), None],
        age=[40],
        default_next_month=[0, 1, None],
        **{f"pay_{month}": [-2, -1, 0, 1, 2, None] for month in (0, 2, 3, 4, 5)},
        **{
            f"{kind}_amt{month}": amounts
            for kind in ("bill", "pay")
            for month in range(1, 7)
        },
    )

    symbols = ["idx01", "idx02", "idx05", "idx06", *(f"s{i}" for i in range(19))]
    quotes = generate_table(
        "market_quotes",
        9000,
        "quote_id",
        kind=["index", *["sector"] * 40, "stock"],
        symbol=symbols,
        quoted_at=make_timestamp_sampler(33),
        **dict.fromkeys(
            ["price", "prev_close", "volume", "amount", "sector_pct"],
            QUOTE_NUMBER_STRINGS,
        ),
    )
    write_table(root, "market_quotes", quotes[:200])

    labels = [0, 0, 1, 2, 3, 101, 102, -1]
    generate_table(
        "image_predictions",
        150,
        "image_id",
        image_path=lambda: f"a/{rng.random()}.jpg",
        true_label=labels,
        pred_label=labels,
        true_name=["b", "～"],
        pred_name=["a", "😀"],
        confidence=[0.0, 0.25, 0.5, 1.0],
    )
    scores = [0.0, -0.0, 1.5, 1.5, -2.0, 3e38, -3e38] * 6 + [
        float("nan"),
        float("inf"),
        None,
    ]
    generate_table(
        "embeddings",
        60,
        "vec_id",
        embedding=lambda: sample_values(scores, 0, 8) or rng.choice([[], None]),
    )
    text_fragments = [*"aAé", "e\N{COMBINING ACUTE ACCENT}", *"词٣½_  \n\r\t"]
    generate_table(
        "documents", 30, "doc_id", text=make_text_sampler(text_fragments, "", 30)
    )
    generate_table(
        "conversations",
        40,
        None,
        conv_id=[1, 2, -3],
        role=["user", "user", "User", None],
        text=make_text_sampler(text_fragments, "", 30),
    )
    return str(root)
