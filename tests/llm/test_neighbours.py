import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from ledgermill.llm import neighbours
from ledgermill.llm.bit_codes import CODE_COLUMNS, CodeBlock, Quantiser
from ledgermill.llm.cell_bounds import CellBounds
from ledgermill.llm.frames import read_corpus_table
from ledgermill.llm.neighbours import TopKSearch, build_index, search
from ledgermill.llm.queries import nearest_neighbours
from tests.support import (
    NAN,
    NO_BROADCAST,
    assert_same_rows,
    get_physical_plan,
    settings,
    stored_rows,
    collect_tuples,
)


def vectors(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return df.selectExpr("*", "'x' AS code", "'x' AS score", "'x' AS down")


def brute_force_knn(vectors_by_id, query_ids, k):
    ids = np.array(list(vectors_by_id))
    matrix = np.array(list(vectors_by_id.values()))
    for query_id in query_ids:
        scores = (matrix * vectors_by_id[query_id]).sum(axis=1)
        top_k_indices = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][
            :k
        ]
        yield from (
            (query_id, rank, ids[i], scores[i])
            for rank, i in enumerate(top_k_indices, start=1)
        )


def test_recall_and_exact_scores_on_embeddings_table(spark, large_dir):
    vectors_by_id = {
        row["vec_id"]: row["embedding"] for row in stored_rows(large_dir, "embeddings")
    }
    ground_truth = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_knn(
            vectors_by_id, [vec_id for vec_id in vectors_by_id if vec_id % 20 == 0], 20
        )
    }
    matches = collect_tuples(
        nearest_neighbours(spark, large_dir), "query_id", "vec_id", "score"
    )
    assert len(matches) == len(ground_truth) and len(
        ground_truth & {match[:2] for match in matches}
    ) > 0.99 * len(ground_truth)
    assert all(
        score
        == pytest.approx(
            np.dot(vectors_by_id[query_id], vectors_by_id[vec_id]), abs=1e-14
        )
        for query_id, vec_id, score in matches
    )


def test_blockwise_search_handles_ties_and_unequal_norms(spark):
    random = np.random.default_rng(0)
    matrix = (1 + random.normal(size=(300, 24))) * random.lognormal(size=(300, 1))
    matrix[::3] = matrix[0] * 9
    vectors_by_id = dict(enumerate(matrix.tolist()))
    df = vectors(spark, list(vectors_by_id.items()))
    matches_df = search(build_index(df), df, 5, confidence=6, block_values=1000)
    assert_same_rows(
        collect_tuples(matches_df),
        list(brute_force_knn(vectors_by_id, vectors_by_id, 5)),
    )


@pytest.mark.parametrize("planes", [1, 3])
def test_estimates_are_unbiased_and_within_error_bound(planes):
    random = np.random.default_rng(0)
    matrix = 3 + random.normal(size=(5000, 48))
    queries = random.normal(size=(4, 48))
    quantiser = Quantiser.fitted(matrix, 4, 256, seed=1)
    codes = dict(zip(CODE_COLUMNS, quantiser.encode(pa.array(matrix.tolist()))))
    z_scores = np.empty((len(queries), len(matrix)))
    for cell in range(len(quantiser.centres)):
        cell_mask = codes["cell"].to_numpy() == cell
        block = CodeBlock(quantiser, pa.table(codes).filter(cell_mask))
        (_, estimates), (_, upper_bounds) = (
            next(block.ceilings(queries, planes, confidence)) for confidence in (0, 1)
        )
        z_scores[:, cell_mask] = (estimates - queries @ matrix[cell_mask].T) / (
            upper_bounds - estimates
        )
    assert (
        abs(z_scores.mean()) < 0.1
        and 0.8 < z_scores.std() < 1.1
        and (abs(z_scores) < 3).mean() > 0.99
    )


def test_multi_block_search_keeps_recall_without_scanning_raw_embeddings(
    spark, large_dir, monkeypatch
):
    vectors_by_id = {
        row["vec_id"]: row["embedding"] for row in stored_rows(large_dir, "embeddings")
    }
    ground_truth = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_knn(
            vectors_by_id, [vec_id for vec_id in vectors_by_id if vec_id % 10 == 0], 20
        )
    }
    scan_dfs, original_scan = [], TopKSearch._scan
    monkeypatch.setattr(
        TopKSearch,
        "_scan",
        lambda *args: scan_dfs.append(original_scan(*args)) or scan_dfs[-1],
    )
    monkeypatch.setattr(neighbours, "MAX_BROADCAST_VALUES", 0)
    df = read_corpus_table(spark, large_dir, "embeddings")
    with settings(spark, NO_BROADCAST):
        top_k_search = TopKSearch(
            build_index(df, cells=2),
            df.filter("vec_id % 10 = 0"),
            20,
            block_values=5000,
        )
        assert len(
            ground_truth
            & set(collect_tuples(top_k_search.matches(), "query_id", "vec_id"))
        ) > 0.99 * len(ground_truth)
    assert np.min(top_k_search._blocks) >= 3
    assert len(scan_dfs) == 2 and not any(
        "embedding" in get_physical_plan(scan_df) for scan_df in scan_dfs
    )


def test_few_pairs_are_reranked_despite_many_exact_and_near_duplicates(spark):
    random = np.random.default_rng(0)
    matrix = random.normal(size=(9000, 32))
    matrix[::3], matrix[1::3] = matrix[0], matrix[1] + 1e-3 * matrix[1::3]
    vectors_by_id = dict(
        enumerate((matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).tolist())
    )
    df = spark.createDataFrame(
        pa.table(
            {"vec_id": list(vectors_by_id), "embedding": list(vectors_by_id.values())}
        )
    )
    top_k_search = TopKSearch(
        build_index(df), df.filter("vec_id < 60"), 5, confidence=4
    )
    assert top_k_search.shortlist().count() < 0.02 * 60 * 9000
    assert_same_rows(
        collect_tuples(top_k_search.matches()),
        list(brute_force_knn(vectors_by_id, range(60), 5)),
    )


def test_search_prunes_distant_clusters_without_losing_matches(spark):
    random = np.random.default_rng(0)
    matrix = random.normal(size=(40, 32))[np.arange(6000) % 40] + 0.1 * random.normal(
        size=(6000, 32)
    )
    vectors_by_id = dict(enumerate(matrix.tolist()))
    df = spark.createDataFrame(
        pa.table(
            {"vec_id": list(vectors_by_id), "embedding": list(vectors_by_id.values())}
        )
    )
    top_k_search = TopKSearch(
        build_index(df, cells=80), df.filter("vec_id < 200"), 10, confidence=5
    )
    assert top_k_search.pairs_scanned() < 0.05 * 200 * 6000
    assert_same_rows(
        collect_tuples(top_k_search.matches()),
        list(brute_force_knn(vectors_by_id, range(200), 10)),
    )


@hypothesis_settings(deadline=None)
@given(st.integers(0, 2**32), st.integers(1, 60), st.integers(1, 12), st.integers(1, 8))
def test_probed_cells_cover_all_top_k_rows_including_ties(
    seed, sample_size, num_cells, k
):
    random = np.random.default_rng(seed)
    matrix = random.integers(-3, 4, (60, 2)) / 10
    ids = random.integers(40, size=60)
    quantiser = Quantiser.fitted(matrix[:sample_size], num_cells, 64, seed)
    codes = dict(zip(CODE_COLUMNS, quantiser.encode(pa.array(matrix.tolist()))))
    cell_ids, row_radii = (codes[name].to_numpy() for name in ("cell", "radius"))
    non_empty_cells = np.unique(cell_ids)
    cell_radii = np.array(
        [row_radii[cell_ids == cell_id].max() for cell_id in non_empty_cells]
    )
    bounds = CellBounds(
        non_empty_cells,
        quantiser.centres[non_empty_cells],
        cell_radii,
        matrix[:sample_size],
        ids[:sample_size],
    )
    probe_lists, _ = bounds.routes(pa.array(matrix.tolist()), pa.array(ids), k)
    for query, query_id, probed_cells in zip(matrix, ids, probe_lists.to_pylist()):
        scores = np.where(ids == query_id, -np.inf, matrix @ query)
        assert set(cell_ids[scores >= np.sort(scores)[-k]]) <= set(probed_cells)


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [NAN, 1.0],
        [float("-inf"), 1.0],
    ]
    valid_rows = [(10, [1.0, 2.0]), (10, [1.0, 2.0]), (11, [3.0]), (12, [-1.0, 0.0])]
    df = vectors(spark, [*enumerate(invalid_vectors), (None, [5.0, 5.0]), *valid_rows])
    expected = list(
        brute_force_knn(
            {10: [1.0, 2.0], 11: [3.0, 0.0], 12: [-1.0, 0.0]}, [10, 11, 12], 20
        )
    )
    assert_same_rows(collect_tuples(search(build_index(df), df, 20)), expected)


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_empty_or_single_row_input_returns_no_matches(spark, rows):
    assert (
        search(build_index(vectors(spark, rows)), vectors(spark, rows), 3).count() == 0
    )
