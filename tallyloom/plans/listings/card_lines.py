"""Parse cards made up of unstructured text lines into listings.

Lines are assigned a role by content rather than position. Parsing uses array functions on each
card's lines, so they never have to be exploded and regrouped by card.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.arrays import evaluate_once
from tallyloom.functions.labels import case_when, match_first_rule
from tallyloom.functions.text import (
    build_alternation_pattern,
    default_if_empty,
    is_non_empty,
    null_to_empty,
    anchor_pattern,
)
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.sizing import repartition_if_small
from tallyloom.plans.listings.cards import COLUMN_WIDTHS, HEADCOUNT, job_area
from tallyloom.plans.listings.pay import DASH, STRICT_RULES, with_pay_range
from tallyloom.plans.listings.vocabulary import (
    ALL_BENEFIT_WORDS,
    ALL_STOP_WORDS,
    INDUSTRY_BY_KEYWORD,
    NEGOTIABLE,
    STANDARD_LABELS,
)
from tallyloom.sources.database import truncate_to_widths
from tallyloom.sources.workspace import materialize

MIN_LINES = 5
OUTCOMES = ("too_short", "no_title", "no_company", "duplicate", "kept")

# Patterns that identify each line role.
_RECRUITER = "女士|先生|HR|招聘|沟通"
_PAY_RANGE = f"[0-9]{DASH}[0-9]"
_PAY_UNIT = "[万千元Kk]"
_ROLE_PATTERNS = (
    ("place", r"(?s)\A(?=.*·).{1,29}\z"),
    ("education", anchor_pattern("博士|硕士|统招本科|本科|大专|中专|高中|学历不限")),
    (
        "work_year",
        anchor_pattern(
            "经验不限|应届|在校|实习|无需经验|1年以下|1年以内|[0-9]+-[0-9]+年|[0-9]+年以上"
        ),
    ),
    ("com_size", anchor_pattern(f"{HEADCOUNT}|20人以下")),
)

_PUBLIC_BODY = "事业单位|政府机关"
_PUBLIC_SECTOR = "科研/事业单位"
_OWNERSHIP = anchor_pattern(
    f"民营|私企|国企|国有|央企|合资|外资|外商|欧美|上市公司|其它|{_PUBLIC_BODY}"
)
_BADGE = anchor_pattern(
    "最佳雇主|优选雇主|[A-D]轮|天使轮|已上市|未融资|不需要融资|[0-9,.]+"
)
_ACTIVITY = "回复|活跃|投递|关注|收藏|查看"
_JOB_TITLE = "经理|总监|主管|专员"
_BUSINESS_TERM = (
    r"会计|财务|审计|税务|\A(?:经营|销售|基金|员工|业务|客户|产品|项目|互联网|O2O)"
)
_NAME_END = r"(?:[(（].*[)）])?\s*\z"

# Role patterns for the remaining lines. A line that matches none is a tag or an industry name.
_EXTRA_ROLE_PATTERNS = (
    ("ownership", _OWNERSHIP),
    ("badge", f"{_BADGE}|{_ACTIVITY}"),
    (
        "requirement",
        anchor_pattern(r"[-\p{Nd} 一十]+年 ?(?:经验|以上|以内)?|中技|无经验"),
    ),
    (
        "loose_pay",
        anchor_pattern(
            rf"\p{{Nd}}(?:[\p{{Nd}}. 万千元Kk]|{DASH})+(?:以上)?|{NEGOTIABLE}"
        ),
    ),
    ("company", f"..(?:公司|集团|工作室|事务所){_NAME_END}"),
)
# Institution name suffixes. These are ambiguous, as tags and industry names also use them.
_INSTITUTION = f"..(?:研究院|研究所|银行|医院|大学|学院|中心|厂){_NAME_END}"

# Skills, lists, business terms, degrees and benefits, which are never treated as company names.
_NON_COMPANY_NAME = "|".join(
    [
        anchor_pattern(rf"\p{{ASCII}}+|{build_alternation_pattern(ALL_STOP_WORDS)}"),
        f"/|{_BUSINESS_TERM}|{_JOB_TITLE}|博士|硕士|本科|大专|学历",
        r"(?:补贴|津贴|补助|报销|积分|基金|礼包|礼金|福利|优惠|双休|假期?|奖|券|卡|分析|运营|建模)\z",
        build_alternation_pattern(ALL_BENEFIT_WORDS),
    ]
)


def is_complete() -> Column:
    """Return whether a card has at least ``MIN_LINES`` lines; shorter cards count as truncated."""
    return F.size("card_lines") >= MIN_LINES


def with_line_roles(cards: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """Extract the title, pay, location, education, experience and size lines of each complete card.

    ``lines`` holds the relevant body lines as structs of ``text`` and ``role`` (null if unclassified).
    """

    def is_pay(line: Column) -> Column:
        return (line == NEGOTIABLE) | (line.rlike(_PAY_RANGE) & line.rlike(_PAY_UNIT))

    def classify_line(line: Column, idx: Column) -> Column:
        has_pay_role = (idx + 1 == F.col("_first_pay")) | (line == NEGOTIABLE)
        role = F.when(has_pay_role, "pay").otherwise(
            match_first_rule(line, _ROLE_PATTERNS)
        )
        return F.struct(line.alias("text"), role.alias("role"))

    def is_body_line(line: Column, idx: Column) -> Column:
        return (idx > 0) & (F.length(line) > 1) & ~line.rlike(_RECRUITER)

    first_pay_position = F.array_position(F.transform("_body", is_pay), True)
    return (
        repartition_if_small(cards.filter(F.size("card_lines") >= min_lines))
        .withColumn("_body", F.filter("card_lines", is_body_line))
        .withColumn("_first_pay", evaluate_once(first_pay_position))
        .withColumn("lines", F.transform("_body", classify_line))
        .withColumns(
            {
                "job_name": F.get("card_lines", 0),
                "pay_text": _last_line_with_role("pay"),
            }
        )
        .withColumns({role: _last_line_with_role(role) for role, _ in _ROLE_PATTERNS})
        .withColumn("district", F.split_part("place", F.lit("·"), F.lit(2)))
        .drop("_body", "_first_pay")
    )


def with_standard_labels(classified_cards: DataFrame) -> DataFrame:
    """Normalize education, experience and size to standard labels, falling back to the full card text."""
    full_text = F.col("_everything")
    labels = {
        field: F.coalesce(
            match_first_rule(field, rules),
            match_first_rule(full_text, rules),
            F.lit(""),
        )
        for field, rules in STANDARD_LABELS.items()
    }
    with_full_text = classified_cards.withColumn(
        "_everything", F.array_join("card_lines", " ")
    )
    return with_full_text.withColumns(labels).drop("_everything")


def with_industry_label(classified_cards: DataFrame) -> DataFrame:
    """Add ``com_type``: public sector if the last ownership line is a public body, else by keyword."""
    ownership_lines = F.filter(
        F.col("lines")["text"], lambda text: text.rlike(_OWNERSHIP)
    )
    is_public = F.try_element_at(ownership_lines, F.lit(-1)).rlike(
        anchor_pattern(_PUBLIC_BODY)
    )
    keyword_industry = match_first_rule("_everything", INDUSTRY_BY_KEYWORD)
    return (
        classified_cards.withColumn("_everything", F.array_join("card_lines", " "))
        .withColumn(
            "com_type",
            F.when(is_public, _PUBLIC_SECTOR).otherwise(
                null_to_empty(keyword_industry)
            ),
        )
        .drop("_everything")
    )


def with_company_by_length(classified_cards: DataFrame) -> DataFrame:
    """Add ``com_name`` and ``tags`` based on the length and order of the unclassified lines.

    Intended for job boards that list the company before the tags and omit legal suffixes. The
    first long line is the company, unless it is a business term and a later line can replace it.
    """

    def is_unclassified(line: Column) -> Column:
        noise_pattern = "|".join([_JOB_TITLE, _ACTIVITY, _BADGE, _OWNERSHIP])
        return line["role"].isNull() & ~line["text"].rlike(noise_pattern)

    def is_candidate(text: Column) -> Column:
        return (F.length(text) > 5) & ~text.rlike(
            "·|" + anchor_pattern("[A-Za-z0-9 ]+")
        )

    def is_business_term(text: Column) -> Column:
        return (F.length(text) < 15) & text.rlike(_BUSINESS_TERM)

    def is_fallback(text: Column) -> Column:
        return (
            is_candidate(text) & ~is_business_term(text) & F.length(text).between(8, 29)
        )

    def find_indexes(predicate) -> Column:
        return F.transform("_leftovers", lambda text, idx: F.when(predicate(text), idx))

    def is_tag(text: Column, idx: Column) -> Column:
        return (
            (F.length(text) < 30)
            & ~idx.eqNullSafe(first_idx)
            & ~idx.eqNullSafe(company_idx)
        )

    first_idx = F.col("_first")
    company_idx = F.col("_chosen")
    fallback_idx = F.when(
        is_business_term(F.get("_leftovers", first_idx)),
        F.array_max(find_indexes(is_fallback)),
    )
    return (
        classified_cards.withColumn(
            "_leftovers", F.filter("lines", is_unclassified)["text"]
        )
        .withColumn("_first", evaluate_once(F.array_min(find_indexes(is_candidate))))
        .withColumn("_chosen", evaluate_once(F.coalesce(fallback_idx, first_idx)))
        .withColumn("com_name", null_to_empty(F.get("_leftovers", company_idx)))
        .withColumn("tags", F.filter("_leftovers", is_tag))
        .drop("_leftovers", "_first", "_chosen")
    )


def with_company(classified_cards: DataFrame) -> DataFrame:
    """Add ``com_name``, ``com_type`` and ``job_benefits`` from the unclassified lines.

    The company is the last line that ends in a legal suffix. The first fallback is the line just
    before the ownership and size details, if it is a plausible name. The second is the first line
    with an institution suffix that doesn't follow those details. Unclassified lines before the
    company are tags, and those after it name the industry. ``com_name`` is null if no line qualifies.
    """

    def refine_role(line: Column) -> Column:
        city_role = F.when(line["text"] == F.col("city"), "city")
        extra_role = match_first_rule(line["text"], _EXTRA_ROLE_PATTERNS)
        role = F.coalesce(line["role"], city_role, extra_role, F.lit("free"))
        return line.withField("role", role)

    def find_role_indexes(*roles: str) -> Column:
        return F.transform(
            "lines", lambda line, idx: F.when(line["role"].isin(*roles), idx)
        )

    def get_unclassified_lines(index_predicate) -> Column:
        matches = F.filter(
            "lines", lambda line, idx: (line["role"] == "free") & index_predicate(idx)
        )
        return F.array_distinct(matches["text"])

    before_details_idx = F.array_min(find_role_indexes("ownership", "com_size")) - 1
    preceding_line = F.get("lines", F.col("_before_details"))
    is_plausible_name = (preceding_line["role"] == "free") & ~preceding_line[
        "text"
    ].rlike(_NON_COMPANY_NAME)
    institution_indexes = F.transform(
        "lines",
        lambda line, idx: F.when(
            (line["role"] == "free")
            & line["text"].rlike(_INSTITUTION)
            & ~line["text"].contains("/")
            & (idx <= F.coalesce("_before_details", idx)),
            idx,
        ),
    )
    company_idx_expr = F.coalesce(
        F.array_max(find_role_indexes("company")),
        F.when(is_plausible_name, F.col("_before_details")),
        F.array_min(institution_indexes),
    )
    company_idx = F.col("_company_place")
    tags = get_unclassified_lines(
        lambda idx: company_idx.isNull() | (idx < company_idx)
    )
    industry_sources = ("_industry", "com_name", _last_line_with_role("ownership"))
    industries = [
        match_first_rule(source, INDUSTRY_BY_KEYWORD) for source in industry_sources
    ]
    return (
        classified_cards.withColumn("lines", F.transform("lines", refine_role))
        .withColumn("_before_details", evaluate_once(before_details_idx))
        .withColumn("_company_place", evaluate_once(company_idx_expr))
        .withColumn("com_name", F.get("lines", company_idx)["text"])
        .withColumn(
            "_industry",
            F.array_join(get_unclassified_lines(lambda idx: idx > company_idx), " "),
        )
        .withColumn("com_type", null_to_empty(F.coalesce(*industries)))
        .withColumn("job_benefits", F.array_join(tags, "/"))
        .drop("_before_details", "_company_place", "_industry")
    )


def parse_cards(cards: DataFrame, by_length: bool = False) -> DataFrame:
    """Parse each card that has lines into a listing with its ``line_count`` and one of ``OUTCOMES``.

    Pay is parsed with the strict rules and defaults to 0. The first valid card for each job is
    marked as kept and later ones as duplicates. ``by_length`` extracts company, tags and industry
    with the simpler length and keyword heuristics.
    """
    classified_cards = with_line_roles(cards, min_lines=0)
    if by_length:
        parsed = with_company_by_length(with_industry_label(classified_cards))
        parsed = parsed.withColumn("job_benefits", F.array_join("tags", "/"))
    else:
        pay_text = default_if_empty("pay_text", _last_line_with_role("loose_pay"))
        parsed = with_company(classified_cards).withColumn("pay_text", pay_text)
    with_pay = with_pay_range(with_standard_labels(parsed), "pay_text", STRICT_RULES)
    listings = with_pay.select(
        "card_id",
        F.size("card_lines").alias("line_count"),
        *[F.trim(name).alias(name) for name in ("job_name", "com_name")],
        *[F.zeroifnull(name).alias(name) for name in ("salary_lower", "salary_high")],
        *STANDARD_LABELS,
        "com_type",
        "job_benefits",
        "city",
        "district",
        job_area(F.col("district")),
    )
    widths = {name: COLUMN_WIDTHS[name] for name in ("job_name", "com_name")}
    return _with_outcome(materialize(truncate_to_widths(listings, widths)))


def _with_outcome(listings: DataFrame) -> DataFrame:
    reject_conditions = [
        F.col("line_count") < MIN_LINES,
        ~is_non_empty("job_name"),
        ~is_non_empty("com_name"),
    ]
    is_valid = case_when(zip(reject_conditions, OUTCOMES)).isNull()
    job_key = F.struct("job_name", "com_name").alias("job")
    first_card_ids = (
        listings.filter(is_valid)
        .groupBy(job_key)
        .agg(F.min("card_id").alias("first_id"))
    )
    outcome = case_when(
        zip([*reject_conditions, F.col("card_id") > F.col("first_id")], OUTCOMES),
        "kept",
    )
    joined = lookup_join(listings.select("*", job_key), first_card_ids, "job", "left")
    return joined.select(*listings.columns, outcome.alias("outcome"))


def _last_line_with_role(role: str) -> Column:
    """Return the text of the last line with ``role``, or an empty string if there is none."""
    matches = F.filter("lines", lambda line: line["role"] == role)
    return null_to_empty(F.try_element_at(matches, F.lit(-1))["text"])
