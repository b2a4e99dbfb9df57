"""Tests for job card parsing and listing table maintenance. All adverts are synthetic."""

import pytest
from tallyloom.plans.listings import companies, queries
from tallyloom.session import changed_settings
from tallyloom.sources.tables import read_table
from tests.support import report, rows, write_table

UNPARSED_PAY = (None, None)
# Each case is (salary text, expected basic parser result, expected strict parser result).
PAY_EXAMPLES = [
    ("30-60K", (30, 60), (30, 60)),
    ("1-1.3万·13薪", (10, 13), (10, 13)),
    ("8.5千-1.2万", (8, 12), (8, 12)),
    ("1.5-3万/月", (15, 30), UNPARSED_PAY),
    ("22.5k以上", (22, 45), (22, 44)),
    ("12-9K", (12, 9), (9, 12)),
    ("200-300元/天", (200, 300), (4, 6)),
    ("9000-14000元", (9000, 14000), (9, 14)),
    ("1..2-3万", UNPARSED_PAY, UNPARSED_PAY),
    ("9" * 50 + "-1K", UNPARSED_PAY, UNPARSED_PAY),
    ("面议", UNPARSED_PAY, UNPARSED_PAY),
]

LISTINGS = [
    {
        "listing_id": 7,
        "job_name": "分析师",
        "com_name": "甲乙船务有限公司",
        "education": "大专",
    },
    {"listing_id": 9, "job_name": "分析师", "com_name": "甲乙船务有限公司", "city": ""},
]
CARDS = [
    {
        "card_id": 1,
        "title": "分析师",
        "company": "甲乙船务有限公司",
        "tags": "本科/1-3年",
    },
    {
        "card_id": 2,
        "title": "顾问",
        "company": "丙丁银行",
        "city": "甲城",
        "area": "东区",
        "tags": "年终奖",
    },
    {"card_id": 3, "title": "顾问", "company": "丙丁银行", "salary_text": "20-10K"},
]


@pytest.fixture
def root(tmp_path):
    write_table(tmp_path, "job_listings", LISTINGS)
    return write_table(tmp_path, "job_cards", CARDS)


@pytest.fixture
def directory(tmp_path):
    path = tmp_path / "directory.csv"
    csv_text = "com_size,com_name,com_type\n,甲乙船务有限公司,旧\n20-99人,甲乙船务有限公司,互联网/IT\n"
    path.write_text(csv_text, encoding="utf-8-sig")
    return str(path)


def read_stored_listings(spark, output_dir, *columns):
    return rows(read_table(spark, output_dir, "job_listings").select(*columns))


def test_basic_and_strict_pay_range_parsing(spark, tmp_path):
    salary_texts, expected_basic, expected_strict = zip(*PAY_EXAMPLES)
    cards = [{"card_id": n, "salary_text": text} for n, text in enumerate(salary_texts)]
    root = write_table(tmp_path, "job_cards", cards)
    assert (
        tuple(row[1:] for row in rows(queries.pay_range_parse_basic(spark, root)))
        == expected_basic
    )
    assert (
        tuple(row[1:] for row in rows(queries.pay_range_parse_strict(spark, root)))
        == expected_strict
    )


def test_company_directory_keeps_last_entry_across_partitions(spark, tmp_path):
    header = "com_name,com_type,com_size\n"
    (tmp_path / "1.csv").write_text(
        header + "".join(f"a,t{n},\nb,t{n},\n" for n in range(2_000))
    )
    (tmp_path / "2.csv").write_text(header + "a,newest,\n")
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "directory")
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        entries = rows(companies.read_company_directory(spark, str(tmp_path)))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert entries == [("a", "newest", None), ("b", "t1999", None)]
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("directory"))
    assert (
        max(
            tracker.getStageInfo(stage_id).numTasks
            for job in jobs
            for stage_id in job.stageIds
        )
        > 5
    )


def test_infers_industry_and_size_from_company_name_in_rule_order(spark, tmp_path):
    names = [
        "甲移动通信(上市)",
        "甲移动通信(上市)",
        "乙医疗芯片（外资）",
        "丙智能",
        "丁",
        "",
        None,
    ]
    root = write_table(tmp_path, "job_listings", [{"com_name": name} for name in names])
    assert rows(queries.company_name_inference(spark, root)) == [
        ("丁", 1, "", ""),
        ("丙智能", 1, "互联网", ""),
        ("乙医疗芯片（外资）", 1, "半导体/电子", "外资企业"),
        ("甲移动通信(上市)", 2, "互联网", "大型企业"),
    ]


def test_word_cloud_uses_full_vocabulary(spark, tmp_path):
    root = write_table(
        tmp_path, "job_listings", [{"job_benefits": "完善年终奖3-6个月餐补/餐补 的"}]
    )
    assert rows(queries.benefit_word_cloud(spark, root)) == [
        (1, "餐补", 2),
        (2, "年终奖3-6个月", 1),
    ]
