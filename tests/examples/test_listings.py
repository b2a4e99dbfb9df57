"""Tests for the job listing and search queries, using synthetic rows and hand-computed results."""

import pytest

from tallyloom.plans.listings import queries
from tallyloom.plans.logs.queries import search_hot_keys
from tests.support import assert_rows, write_table

LISTING_COLUMNS = "salary_lower salary_high com_name com_type work_year education job_benefits city".split()
LISTINGS = [
    (10, 10, "甲", "金融", "应届", "本科", "弹性工作不打卡福利/Gym", "A"),
    (30, 39, "甲", "金融", "应届", "本科", "Gym+餐", "A"),
    (0, 5, "", "金融", "不限", "博士", None, "A"),
    (None, 50, None, "", None, " ", "", ""),
]


@pytest.fixture
def root(tmp_path):
    records = [
        {"listing_id": i, **dict(zip(LISTING_COLUMNS, row))}
        for i, row in enumerate(LISTINGS)
    ]
    return write_table(tmp_path, "job_listings", records)


def write_cards(root, column, values):
    records = [
        {"card_id": i, "keyword": "k", column: value} for i, value in enumerate(values)
    ]
    return write_table(root, "job_cards", records)


def test_salary_metrics(spark, root):
    assert_rows(queries.listing_kpis(spark, root), (4, 15.7, 50, "A", 2))
    empty_levels = [("1-3年", 2), ("3-5年", 3), ("5-10年", 4), ("10年以上", 5)]
    assert_rows(
        queries.experience_pay_profile(spark, root),
        ("应届", 1, 2, 20.0, 24.5, 22.3),
        *[(*level, 0, None, None, None) for level in empty_levels],
        ("不限", 6, 1, 0.0, 5.0, 2.5),
    )
    histogram_df = queries.pay_histogram(spark, root)
    assert_rows(
        histogram_df,
        (0, "0-10K", 1),
        (10, "10-20K", 1),
        (20, "20-30K", 0),
        (30, "30-40K", 1),
    )


def test_benefit_keywords_and_hiring_intensity(spark, root):
    assert_rows(
        queries.benefit_keywords_top(spark, root),
        (1, "Gym", 2),
        (2, "弹性工作不打卡", 1),
    )
    assert_rows(
        queries.hiring_intensity(spark, root),
        ("A", "金融", "未知", 3, 100.0, "高", 3.0, 3.0, 2.0),
        ("未知", "未知", "未知", 1, 0.0, "低", 1.0, 1.0, 2.0),
    )


def test_card_field_extraction_and_label_standardisation(spark, tmp_path):
    cards = [
        [
            "分析师",
            "1-2万",
            "3-4万",
            "甲·东区·路",
            "硕士",
            "中专",
            "1年以内",
            "20-100人",
            "HR·某",
            "银行",
        ],
        ["智能顾问(博士)", None, "面议", "3-5 年", "上市公司", "某某科技"],
        ["软件专员", "民营", "政府机关", "", ""],
        ["太短", "本科"],
    ]
    root = write_cards(tmp_path, "card_lines", cards)
    assert_rows(
        queries.card_line_roles(spark, root),
        (0, "分析师", "1-2万", "甲·东区·路", "东区", "中专", "1年以内", "20-100人"),
        (1, "智能顾问(博士)", "面议", *[""] * 5),
        (2, "软件专员", *[""] * 6),
    )
    assert_rows(
        queries.card_label_standardise(spark, root),
        (0, "高中", "应届", "20-99人"),
        (1, "博士", "3-5年", "1000-9999人"),
        (2, "", "", ""),
    )
    industries_df = queries.card_industry_label(spark, root)
    assert_rows(industries_df, (0, "金融"), (1, "互联网"), (2, "科研/事业单位"))


def test_extracts_company_and_tags_by_line_length(spark, tmp_path):
    cards = [
        [
            "职位",
            "Power Query",
            "年终奖",
            "甲乙船务公司",
            "年终奖",
            "丙丁实业有限公司",
            "D轮",
            "1,200",
        ],
        [
            "职位",
            "客户分层运营",
            "甲乙船务有限公司",
            "丙丁实业有限公司",
            "七个字的某公司",
            "今日活跃",
        ],
        ["职位", "注册会计师证", "民营", "本科", "长" * 30],
        ["职位", "数据产品经理岗", "民营", "本科", "五个字公司"],
    ]
    assert_rows(
        queries.card_company_tags(spark, write_cards(tmp_path, "card_lines", cards)),
        (0, "甲乙船务公司", ("Power Query", "年终奖", "年终奖", "丙丁实业有限公司")),
        (1, "丙丁实业有限公司", ("甲乙船务有限公司", "七个字的某公司")),
        (2, "注册会计师证", ()),
        (3, "", ("五个字公司",)),
    )


def test_top_search_keywords(spark, tmp_path):
    turns = [
        (7, 0, "user", "b a_b, B 词2"),
        (7, 1, "assistant", "a a a"),
        (8, 0, "user", None),
    ]
    keywords_df = search_hot_keys(
        spark, write_table(tmp_path, "conversations", turns), n=3
    )
    assert_rows(
        keywords_df, (7, 1, "b", "7_b", 2), (7, 2, "B", "7_B", 1), (7, 3, "a", "7_a", 1)
    )
