"""Compare provider networks, influence scores and golden records with brute-force results."""

from collections import Counter
from itertools import combinations, pairwise

from rxmill.plans.oncology.sql import CLEAN_CLAIMS
from rxmill.plans.providers import networks, queries
from rxmill.sources.tables import PROVIDER_MDM, RAW_CLAIMS_RX
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.tables import make_df, read_records


def get_provider_paths(data_dir, condition):
    """Return each patient's provider IDs, ordered by first fill date and then by ID."""
    paths_sql = f"""
    SELECT list(provider_id ORDER BY first_fill, provider_id)
    FROM (
        SELECT patient_id, provider_id, min(fill_date) AS first_fill
        FROM ({CLEAN_CLAIMS}) WHERE {condition} GROUP BY ALL
    )
    GROUP BY patient_id
    """
    return [path for (path,) in collect_rows(run_sql(paths_sql, data_dir))]


def test_care_networks(spark, data_dir):
    paths = get_provider_paths(data_dir, "true")
    providers = {provider for path in paths for provider in path}
    edges = [pair for path in paths for pair in combinations(path, 2)]
    expected = brute_force.connected_components(providers, edges)
    assert_same_rows(queries.onc_provider_networks(spark, data_dir), expected)


def test_providers_connect_transitively_only_through_shared_patients(spark):
    patient_providers = [(1, 30), (1, 20), (2, 20), (2, 10), (3, 40), (3, 50), (4, 60)]
    claims_df = make_df(
        spark,
        RAW_CLAIMS_RX,
        [{"patient_id": a, "provider_id": b} for a, b in patient_providers],
    )
    expected = [
        (10, 10, 3),
        (20, 10, 3),
        (30, 10, 3),
        (40, 40, 2),
        (50, 40, 2),
        (60, 60, 1),
    ]
    assert_same_rows(networks.find_care_networks(claims_df), expected)


def test_influence_matches_reference_pagerank(spark, data_dir):
    paths = get_provider_paths(data_dir, "fill_date IS NOT NULL")
    weights = Counter(edge for path in paths for edge in pairwise(path))
    inbound_counts = Counter(provider for path in paths for provider in path[1:])
    providers = list({provider for path in paths for provider in path})
    scores = brute_force.pagerank(providers, weights, iterations=20, damping=0.85)
    expected = [
        (provider, inbound_counts[provider], score)
        for provider, score in scores.items()
    ]
    assert_same_rows(queries.onc_provider_influence(spark, data_dir), expected)


def test_golden_records(spark, data_dir):
    def normalize(record, column):
        return (record[column] or "").upper().strip(" ")

    records = read_records(data_dir, PROVIDER_MDM)
    normalized = [
        (r["provider_id"], normalize(r, "state"), normalize(r, "provider_name"))
        for r in records
    ]
    candidates = [record for record in normalized if all(record[1:])]
    matches = [
        (left_id, right_id)
        for (left_id, left_state, left_name), (
            right_id,
            right_state,
            right_name,
        ) in combinations(candidates, 2)
        if left_state == right_state
        and brute_force.within_one_edit(left_name, right_name)
    ]
    expected = brute_force.connected_components(
        [record[0] for record in normalized], matches
    )
    assert_same_rows(queries.provider_golden_records(spark, data_dir), expected)
