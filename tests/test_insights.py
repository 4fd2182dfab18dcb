"""Test estimates against exact results, and models and fuzzy matching against held-out ground truth."""

import random
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, floor, lit, log2, pmod, when

from snaplake.operators.layout import count_column_values
from snaplake.plans.insights import estimates, models, queries
from snaplake.plans.insights.renames import match_renamed_columns, merge_conformed
from snaplake.plans.insights.spelling import merge_spellings, merged_skill_frequency
from snaplake.sinks.daily import DailyTable
from snaplake.sources.tables import read_table
from tests import naive
from tests.awkward import write_tables
from tests.builders import make_df, date_partition, make_file_row
from tests.compare import assert_rows, collect_rows

DAY = date(2026, 6, 24)


@pytest.fixture(scope="module")
def medium_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_member_rows(data_dir, day=None):
    rows = (row for row in naive.table(data_dir, "roster") if row["s_no"] is not None)
    return [
        row
        for row in rows
        if day is None or date_partition(str(day)).items() <= row.items()
    ]


def parse_skills(row):
    tokens = (row["skill_set"] or "").replace('"', "").replace(" | ", ",").split(",")
    return [token.strip(" ") for token in tokens if len(token.strip(" ")) > 2]


def test_approx_distinct_members_is_within_tolerance(spark, data_dir):
    members_by_group = defaultdict(list)
    for row in read_member_rows(data_dir):
        for period in (f"{row['year']}-{row['month']}", "all"):
            members_by_group[
                (row["domain"] or "").strip(" ") or "Not Specified", period
            ].append(row["s_no"])

    actual = collect_rows(queries.approx_distinct_members(spark, data_dir))

    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(members_by_group[key])) for key in members_by_group
    )
    for domain, period, _, estimate in actual:
        assert estimate == pytest.approx(
            len(set(members_by_group[domain, period])), rel=0.05, abs=2
        )


def test_finds_frequent_skills_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    common_skill = concat(
        lit("common"), floor(log2(pmod(F.hash(row_id), lit(4096)) + 1))
    )
    skill_set = concat(common_skill, lit(" | rare"), row_id).alias("skill_set")
    roster_df = spark.range(100_000, numPartitions=5).select(
        row_id.alias("s_no"), skill_set
    )
    exact_counts = Counter(
        skill for row in roster_df.toArrow().to_pylist() for skill in parse_skills(row)
    )

    actual = collect_rows(estimates.estimate_frequent_skills(roster_df))

    assert {row[0] for row in actual} >= {
        skill for skill in exact_counts if exact_counts[skill] >= 1000
    }
    for skill, estimate, total in actual:
        assert (
            total == 200_000
            and exact_counts[skill] >= 800
            and abs(estimate - exact_counts[skill]) <= 200
        )
    assert estimates.estimate_frequent_skills(
        roster_df.filter(F.hash("s_no") == 1)
    ).isEmpty()


def test_quality_quantiles_are_within_rank_error(spark, data_dir):
    scores_by_day = defaultdict(list)
    for run in naive.table(data_dir, "audit_runs"):
        if run["total_rows"] and run["valid_rows"] is not None:
            quality_score = 100 * run["valid_rows"] / run["total_rows"]
            scores_by_day[run["year"], run["month"], run["day"]].append(quality_score)

    actual = queries.approx_quality_quantiles(spark, data_dir).collect()

    assert {row[:3]: row.runs for row in actual} == {
        day: len(scores) for day, scores in scores_by_day.items()
    }
    for row in actual:
        for quantile, value in zip((0.05, 0.25, 0.5), row[4:]):
            assert value in scores_by_day[row[:3]]
            assert (
                sum(score < value for score in scores_by_day[row[:3]]) / row.runs
                <= quantile + 0.01
            )
            assert (
                sum(score <= value for score in scores_by_day[row[:3]]) / row.runs
                >= quantile - 0.01
            )


def test_domain_prediction_does_not_leak_holdout_labels(spark, medium_dir, tmp_path):
    predictions_df = queries.domain_prediction(spark, medium_dir, str(tmp_path))

    holdout_rows = predictions_df.filter("role = 'holdout'").collect()
    accuracy = sum(
        row.known_domain == row.predicted_domain for row in holdout_rows
    ) / len(holdout_rows)
    assert accuracy >= 0.6
    assert_rows(
        spark.read.parquet(f"{tmp_path}/report/version=1"),
        [(len(holdout_rows), accuracy)],
    )

    masked_domain = when(col("s_no") % 5 == 0, "hidden").otherwise(col("domain"))
    roster_df = read_table(spark, medium_dir, "roster")
    masked_predictions_df = models.predict_domains(
        roster_df.withColumn("domain", masked_domain), DAY
    )
    columns = ["s_no", "predicted_domain"]
    assert_rows(
        masked_predictions_df.select(columns),
        collect_rows(predictions_df.select(columns)),
    )


def test_offboarding_risk_meets_auc_threshold(spark, data_root, tmp_path):
    predictions = collect_rows(
        queries.offboarding_risk(spark, f"{data_root}/sf0.1", str(tmp_path))
    )

    positives = Counter(risk for _, risk, left_later in predictions if left_later)
    negatives = Counter(risk for _, risk, left_later in predictions if not left_later)
    u_statistic = sum(
        positives[a] * negatives[b] * ((a > b) + (a == b) / 2)
        for a in positives
        for b in negatives
    )
    auc = u_statistic / (positives.total() * negatives.total())
    assert auc >= 0.62
    report_df = spark.read.parquet(f"{tmp_path}/report/version=1")
    assert_rows(report_df, [(positives.total(), negatives.total(), auc)])


@pytest.mark.parametrize(
    "train_day", [date(2026, 6, 1), date(2026, 6, 22), date(2020, 1, 1)]
)
def test_offboarding_risk_scores_all_members_without_future_leakage(
    spark, awkward_dir, train_day
):
    roster_df = read_table(spark, awkward_dir, "roster")
    scoring_day = date(2026, 6, 22)
    truncated_df = roster_df.filter(concat("year", "month", "day") <= "20260622")

    full_risks, truncated_risks = (
        sorted(
            collect_rows(
                models.predict_offboarding_risk(df, train_day, scoring_day, DAY).drop(
                    "left_later"
                )
            )
        )
        for df in (roster_df, truncated_df)
    )

    assert full_risks == truncated_risks
    members = {row["s_no"] for row in read_member_rows(awkward_dir, scoring_day)}
    assert [s_no for s_no, _ in full_risks] == sorted(members)
    assert all(0 <= risk <= 1 for _, risk in full_risks)


def test_skill_clustering_reduces_inertia(spark, data_dir, tmp_path):
    skills_by_member = defaultdict(frozenset)
    for row in read_member_rows(data_dir, DAY):
        if parse_skills(row):
            skills_by_member[row["s_no"]] |= set(parse_skills(row))

    def compute_inertia(skill_sets):
        vector_sum = Counter()
        for skills in skill_sets:
            vector_sum.update(dict.fromkeys(skills, len(skills) ** -0.5))
        return len(skill_sets) - sum(
            weight**2 for weight in vector_sum.values()
        ) / len(skill_sets)

    actual = collect_rows(
        queries.skill_profile_clusters(spark, data_dir, str(tmp_path))
    )

    assert sorted(row[:2] for row in actual) == sorted(
        (key, len(skills_by_member[key])) for key in skills_by_member
    )
    clusters = defaultdict(list)
    for s_no, _, cluster in actual:
        clusters[cluster].append(skills_by_member[s_no])
    assert set(clusters) <= set(range(20))
    assert sum(len(set(skill_sets)) for skill_sets in clusters.values()) == len(
        set(skills_by_member.values())
    )
    assert sum(map(compute_inertia, clusters.values())) <= 0.88 * compute_inertia(
        list(skills_by_member.values())
    )
    report_df = spark.read.parquet(f"{tmp_path}/report/version=1").select(
        "cluster", "members"
    )
    assert_rows(
        report_df,
        [(cluster, len(skill_sets)) for cluster, skill_sets in clusters.items()],
    )


def test_injected_misspellings_map_to_canonical_skill():
    # The skills and their misspellings are synthetic test data.
    rng = random.Random(8)
    canonical_skills = [
        "".join(rng.choices("bcdfglmnprst", k=8)).title() for _ in range(40)
    ]
    skill_by_spelling = {skill: skill for skill in canonical_skills}
    skill_sets = [
        skill for skill in canonical_skills for _ in range(rng.randint(3, 30))
    ]
    for skill in canonical_skills:
        pos = rng.randrange(1, 7)
        transposition = skill[:pos] + skill[pos + 1] + skill[pos] + skill[pos + 2 :]
        deletion = skill[:pos] + skill[pos + 1 :]
        insertion = skill[:pos] + "x" + skill[pos:]
        for misspelling in (skill.upper(), deletion, insertion, transposition):
            skill_by_spelling[misspelling] = skill
            skill_sets.append(f'"{canonical_skills[0]}";\u00a0{misspelling}\t')
    roster_df = make_df(
        "roster",
        [{"s_no": idx, "skill_set": text} for idx, text in enumerate(skill_sets)],
    )

    merged_df = merge_spellings(
        roster_df, make_df("services", [{"service_name": f" {canonical_skills[1]} "}])
    )

    assert_rows(merged_df.select("spelling", "skill"), skill_by_spelling.items())
    assert_rows(
        merged_df.filter("is_service").select("skill").distinct(),
        [(canonical_skills[1],)],
    )
    member_count = sum(canonical_skills[0] in text for text in skill_sets)
    assert (
        merged_df.filter(col("skill") == canonical_skills[0]).first().skill_members
        == member_count
    )


def test_merged_skill_frequency_deduplicates_members_across_spellings():
    skill_sets = [
        "Python",
        "Python, python",
        "Python",
        "PYTHON",
        "Pyton",
        "Rust",
        "Rust",
    ]
    rows = [
        {"s_no": idx, "skill_set": text, **date_partition("2026-06-24")}
        for idx, text in enumerate(skill_sets)
    ]
    rows.append({"s_no": 99, "skill_set": "Rust", **date_partition("2026-05-24")})

    ranking_df = merged_skill_frequency(
        make_df("roster", rows), make_df("services", []), "2026-06"
    )

    assert collect_rows(ranking_df) == [("Python", 5, 3, 4), ("Rust", 2, 2, 1)]


def test_misspelled_skill_counts_toward_service_staffing(spark, tmp_path):
    skill_sets = ["Kubernets", "Go;\tpyton", "Python", None]
    service_names = ["Kubernetes", "Python", "Flink"]
    tables = {
        "roster": [
            {"s_no": n, "skill_set": text, **date_partition(str(DAY))}
            for n, text in enumerate(skill_sets)
        ],
        "services": [
            {"service_name": name, **date_partition(str(DAY))} for name in service_names
        ],
    }

    staffing_df = queries.merged_service_staffing(spark, write_tables(tmp_path, tables))

    expected = [("kubernetes", 1), ("python", 2), ("flink", 0)]
    assert_rows(staffing_df.select("service", "members"), expected)


def test_renamed_columns_are_matched_despite_dissimilar_headers(spark, medium_dir):
    files, renamed_counts_by_validity = [], Counter()
    standard_header = b"S.No,Names,Skill Set,Domain,DOJ"
    for idx, file in enumerate(naive.table(medium_dir, "processed_files")):
        content = file["content"]
        if content.startswith(standard_header) and len(content) > 500 and idx % 7 == 0:
            content = content.replace(
                standard_header, b"S. No.,Person,Knows,Unit,Since", 1
            )
            renamed_counts_by_validity[
                naive.parse_csv(content, distinct_names=True) is not None
            ] += 1
        files.append(make_file_row(0, file["path"], content))
    files.append(
        make_file_row(
            0, "processed/Teams/x/y.csv", b"S.No,Names,Mail\n1,Ann Oak,ann@oak.test\n"
        )
    )

    matches_df = match_renamed_columns(make_df("processed_files", files)).filter(
        "dataset = 'Teams'"
    )

    assert renamed_counts_by_validity[True] >= 2
    expected_mapping = {
        "person": "names",
        "knows": "skill_set",
        "unit": "domain",
        "since": "doj",
    }
    renamed_df = matches_df.filter(col("column_name").isin(*expected_mapping))
    assert_rows(
        renamed_df.select("column_name", "table_column", "files"),
        [
            (*pair, renamed_counts_by_validity[True])
            for pair in expected_mapping.items()
        ],
    )
    assert_rows(
        matches_df.filter("column_name IN ('s__no_', 'mail', 'names')").select(
            "table_column", "match"
        ),
        [("s_no", "respelled"), ("mail", "unmatched"), ("names", "usual")],
    )


def test_merges_renamed_columns_but_not_distinct_columns_with_similar_values(
    spark, tmp_path
):
    contents = [b"Names,Level\nAnn Oak,3\n"] * 30
    contents += [
        b"Level,Who\n3,Ann Oak\n",
        b"Names,Floor\nBo,3\n",
        b"Names,Level,Floor\nBo,3,3\n",
    ]
    files = [
        make_file_row(0, f"processed/T/{idx}.csv", content)
        for idx, content in enumerate(contents)
    ]

    merged_df = merge_conformed(
        make_df("processed_files", files), "T", DailyTable(spark, str(tmp_path))
    )

    assert_rows(
        count_column_values(merged_df), [("names", 33), ("level", 32), ("floor", 2)]
    )


def test_numeric_columns_match_only_with_similar_header(spark):
    csv_body = b"".join(b"Ann Oak,%d\n" % number for number in range(9))
    headers = ["Qty"] * 30 + ["Check", "Quantité", ""]
    contents = (f"Names,{header}\n".encode() + csv_body for header in headers)
    files = [
        make_file_row(0, f"processed/T/{idx}.csv", content)
        for idx, content in enumerate(contents)
    ]

    matches_df = match_renamed_columns(make_df("processed_files", files)).filter(
        "match != 'usual'"
    )

    assert_rows(
        matches_df.select("column_name", "table_column"),
        [("check", "check"), ("quantité", "qty"), ("unnamed:_1", "unnamed:_1")],
    )
