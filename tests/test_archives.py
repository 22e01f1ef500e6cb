"""Test that invalid raw archives get the correct status and valid ones import losslessly.

All archives in these tests, including the deliberately corrupted ones, are synthetic.
"""

import io
import math
import tracemalloc
import zipfile
from collections import Counter

import numpy as np
import pytest

from kinwatch.plans import ingest
from kinwatch.queries import preparation
from kinwatch.settings import SamplingSettings
from kinwatch.sources import archives, npz
from kinwatch.sources.tables import GRAPH_ARCHIVES
from tests.compare import assert_same_rows, index_by_key
from tests.datasets import read_rows, write_tables


def make_archive(n_nodes=12, n_edges=30, save=np.savez_compressed, **changes):
    rng = np.random.default_rng(n_nodes)
    arrays = {
        "x": rng.normal(size=(n_nodes, 17)),
        "y": rng.integers(-1, 2, n_nodes),
        "edge_index": rng.integers(0, max(n_nodes, 1), (n_edges, 2)),
        "edge_type": rng.integers(0, 12, n_edges),
        "edge_timestamp": rng.integers(1, 731, n_edges),
        "train_mask": np.arange(0, n_nodes, 3),
        "valid_mask": np.arange(0, n_nodes, 4),
        "test_mask": np.arange(0),
    }
    for name, change in changes.items():
        arrays[name] = change(arrays[name]) if callable(change) else change
    stream = io.BytesIO()
    save(stream, **{name: array for name, array in arrays.items() if array is not None})
    return stream.getvalue()


def make_archive_with_member(name, content, compression=zipfile.ZIP_STORED):
    stream = io.BytesIO(make_archive(**{name: None}))
    with zipfile.ZipFile(stream, "a", compression) as archive:
        archive.writestr(f"{name}.npy", content)
    return stream.getvalue()


def make_npy_header(shape):
    stream = io.BytesIO()
    header = {"descr": "<i8", "fortran_order": False, "shape": shape}
    np.lib.format.write_array_header_1_0(stream, header)
    return stream.getvalue()


def flip_byte(content, offset):
    return content[:offset] + bytes([content[offset] ^ 0xFF]) + content[offset + 1 :]


VALID_ARCHIVES = [
    make_archive(),
    make_archive(),
    make_archive(
        300, 2500, np.savez, x=np.asfortranarray, edge_index=np.asfortranarray
    ),
    make_archive(
        9,
        2,
        x=lambda x: x.astype(">f4"),
        edge_index=lambda endpoints: endpoints.astype(">u2"),
    ),
    make_archive(
        5,
        0,
        x=lambda x: np.where(x > 0, np.nan, 1e300),
        note=np.array([{}], dtype=object),
    ),
    make_archive(4, 3, x=lambda x: x > 0, y=np.array([-(2**31), 2**31 - 1, 0, 1])),
    make_archive(0, 0),
]
INVALID_ARCHIVES = {
    "unreadable": [
        None,
        b"",
        make_archive()[:-9],
        flip_byte(make_archive(save=np.savez), 400),
        make_archive(y=lambda y: y.astype(str)),
        make_archive(y=lambda y: y.astype(object), edge_type=None),
        make_archive_with_member("y", b"no array"),
        make_archive_with_member("y", make_npy_header((2**40,))),
    ],
    "missing_array": [
        make_archive(test_mask=None),
        make_archive(x=None, y=lambda y: y[1:]),
    ],
    "bad_shape": [
        make_archive(edge_index=np.transpose),
        make_archive(x=lambda x: x[:, :16]),
        make_archive(x=np.float64(1)),
        make_archive(y=lambda y: y[1:], train_mask=np.array([99])),
        make_archive(edge_type=lambda types: types[:, None]),
        make_archive(edge_timestamp=lambda days: days.astype(float)),
        make_archive(valid_mask=np.ones(12, dtype=bool)),
    ],
    "bad_value": [
        make_archive(edge_index=lambda endpoints: endpoints + 1),
        make_archive(test_mask=np.array([-1])),
        make_archive(y=np.full(12, 2**31)),
        make_archive(edge_timestamp=np.full(30, 2**64 - 1, dtype=np.uint64)),
    ],
}
CASES = [("ok", content) for content in VALID_ARCHIVES] + [
    (status, content)
    for status, contents in INVALID_ARCHIVES.items()
    for content in contents
]
ARCHIVE_ROWS = [
    ((-7) ** (index % 20) + index, f"raw/east coast/Süd {index}.npz", content)
    for index, (_, content) in enumerate(CASES)
]


@pytest.fixture(scope="module")
def archive_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("archives"), graph_archives=ARCHIVE_ROWS
    )


@pytest.fixture(params=["archive_dir", "medium_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_with_numpy(data_dir):
    """Load valid archives and return nodes keyed by (archive_id, node_index) and edge rows."""
    nodes, edges = {}, []
    for archive_id, _, content in sorted(read_rows(data_dir, "graph_archives")):
        if npz.decode(content, 17)[0] != "ok":
            continue
        arrays = np.load(io.BytesIO(content))
        foreground_nodes = {
            node for mask in npz.MASKS for node in arrays[mask].tolist()
        }
        with np.errstate(over="ignore"):
            features = arrays["x"].astype(np.float32).tolist()
        for node_index, label in enumerate(arrays["y"].tolist()):
            stratum = "foreground" if node_index in foreground_nodes else "background"
            nodes[archive_id, node_index] = (stratum, features[node_index], label)
        columns = [
            arrays[name].tolist()
            for name in ("edge_index", "edge_type", "edge_timestamp")
        ]
        for edge_id, (endpoints, edge_type, day) in enumerate(
            zip(*columns, strict=True)
        ):
            edges.append((archive_id, edge_id, *endpoints, edge_type, day))
    return nodes, edges


def expected_import(nodes, edges, selected_keys):
    id_by_key = {key: node_id for node_id, key in enumerate(sorted(selected_keys))}
    imported_edges = [
        (id_by_key[archive_id, src], id_by_key[archive_id, dst], edge_type, day)
        for archive_id, _, src, dst, edge_type, day in edges
        if (archive_id, src) in id_by_key and (archive_id, dst) in id_by_key
    ]
    out_degree, in_degree = (
        Counter(edge[endpoint] for edge in imported_edges) for endpoint in (0, 1)
    )
    return [
        (n, *key, *nodes[key], in_degree[n], out_degree[n])
        for key, n in id_by_key.items()
    ], imported_edges


@pytest.mark.parametrize("status, content", CASES, ids=[status for status, _ in CASES])
def test_decode_reports_first_validation_error(status, content):
    assert npz.decode(content, 17)[0] == status


def test_zip_bombs_are_rejected_with_bounded_memory():
    unreadable = make_archive_with_member("y", bytes(2**26), zipfile.ZIP_DEFLATED)
    oversized = make_archive_with_member(
        "y", make_npy_header((2**23,)) + bytes(2**26), zipfile.ZIP_DEFLATED
    )
    tracemalloc.start()
    statuses = [npz.decode(content, 17)[0] for content in (unreadable, oversized)]
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert statuses == ["unreadable", "bad_shape"] and peak < 2**25


def test_validation_reports_every_archive(spark, archive_dir):
    nodes, edges = load_with_numpy(archive_dir)
    expected = []
    for (archive_id, name, _), (status, _) in zip(ARCHIVE_ROWS, CASES, strict=True):
        strata = [node[0] for key, node in nodes.items() if key[0] == archive_id]
        n_edges = sum(edge[0] == archive_id for edge in edges)
        counts = (len(strata), n_edges, strata.count("foreground"))
        expected.append(
            (archive_id, name, status, *(counts if status == "ok" else [None] * 3))
        )
    assert_same_rows(
        preparation.validate_archives(spark, archive_dir).collect(), expected
    )


def test_edges_match_numpy_arrays(spark, data_dir):
    result_df = preparation.archive_edges(spark, data_dir)
    assert_same_rows(result_df.collect(), load_with_numpy(data_dir)[1])


def test_block_size_does_not_affect_results(spark, archive_dir):
    raw_df = GRAPH_ARCHIVES.read(spark, archive_dir)
    for view in (archives.summaries, archives.nodes, archives.edges):
        small_blocks_df = view(archives.unpack(raw_df, rows_per_block=7))
        assert_same_rows(
            small_blocks_df.collect(), view(archives.unpack(raw_df)).collect()
        )


def test_full_import(spark, data_dir):
    nodes, edges = load_with_numpy(data_dir)
    expected = [(*row[:3], *row[4:]) for row in expected_import(nodes, edges, nodes)[0]]
    assert_same_rows(preparation.ingest_archives(spark, data_dir).collect(), expected)


def test_sampled_import(shuffling_spark, data_dir):
    nodes, edges = load_with_numpy(data_dir)
    rows = preparation.ingest_archives_sampled(shuffling_spark, data_dir).collect()
    stratum_sizes = Counter(node[0] for node in nodes.values())
    assert Counter(row.stratum for row in rows) == {
        name: n // 10 for name, n in stratum_sizes.items()
    }
    sampled_keys = [(row.archive_id, row.node_index) for row in rows]
    assert_same_rows(rows, expected_import(nodes, edges, sampled_keys)[0])


def test_staging_and_import_are_idempotent(spark, archive_dir, open_warehouse):
    raw_df = GRAPH_ARCHIVES.read(spark, archive_dir)
    sampling = SamplingSettings(fraction=0.5, seed=1)
    ingest.stage_archives(open_warehouse(), raw_df.filter("archive_id < 0"))
    results = []
    for _ in range(2):
        warehouse = open_warehouse(sampling=sampling)
        counts = ingest.import_archives(
            warehouse, ingest.stage_archives(warehouse, raw_df)
        )
        results.append(ingest.read_imported_nodes(warehouse).collect())

    assert_same_rows(*results)
    assert warehouse.read("raw_archives").count() == len(ARCHIVE_ROWS)
    rejected = index_by_key(warehouse.read("rejected_archives"), "archive_id").values()
    assert Counter(row.status for row in rejected) == {
        k: len(v) for k, v in INVALID_ARCHIVES.items()
    }
    nodes, edges = load_with_numpy(archive_dir)
    sampled_keys = [(row.archive_id, row.node_index) for row in results[0]]
    expected_edges = expected_import(nodes, edges, sampled_keys)[1]
    assert_same_rows(warehouse.read("edges").collect(), expected_edges)
    assert counts == ingest.ImportCounts(
        len(nodes), len(edges), len(sampled_keys), len(expected_edges)
    )
    assert math.isclose(len(sampled_keys), len(nodes) / 2, abs_tol=1)


def test_reads_archives_from_files(spark, tmp_path):
    (tmp_path / "north").mkdir()
    (tmp_path / "north" / "a b.npz").write_bytes(make_archive(7, 4))
    (tmp_path / "cut.npz").write_bytes(make_archive()[:50])
    (tmp_path / "notes.txt").write_text("no archive")
    result_df = archives.summaries(
        archives.unpack(archives.read_archive_files(spark, str(tmp_path)))
    )
    assert_same_rows(
        result_df.select("status", "n_nodes").collect(),
        [("ok", 7), ("unreadable", None)],
    )
