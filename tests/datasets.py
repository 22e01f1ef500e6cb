"""Small test tables. All users, contacts and scores are synthetic."""

import math
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from kinwatch.graph.model import Graph

_NODE_FIELDS = [
    ("node_id", pa.int64()),
    ("features", pa.list_(pa.float32())),
    ("label", pa.int32()),
]
_EDGE_FIELDS = [
    ("src", pa.int64()),
    ("dst", pa.int64()),
    ("edge_type", pa.int32()),
    ("edge_timestamp", pa.int32()),
]
_UTC_TIMESTAMP = pa.timestamp("us", "UTC")

SCHEMAS = {
    "user_nodes": _NODE_FIELDS,
    "contact_edges": _EDGE_FIELDS,
    "split_masks": [("node_id", pa.int64()), ("split", pa.string())],
    "graph_archives": [
        ("archive_id", pa.int64()),
        ("file_name", pa.string()),
        ("content", pa.binary()),
    ],
    "model_scores": [
        ("node_id", pa.int64()),
        ("run_id", pa.int64()),
        ("label", pa.int32()),
        ("prediction", pa.float64()),
        ("score", pa.float64()),
    ],
    "edge_feed": [
        ("edge_id", pa.int64()),
        *_EDGE_FIELDS,
        ("logged_at", _UTC_TIMESTAMP),
    ],
    "node_updates": [
        ("update_id", pa.int64()),
        *_NODE_FIELDS,
        ("changed_at", _UTC_TIMESTAMP),
    ],
    "verdict_days": [("node_id", pa.int64()), ("verdict_day", pa.int32())],
}


def write_file(path, table, rows):
    schema = pa.schema(SCHEMAS[table])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir, **tables):
    """Write every input table, empty unless its rows are given, and return the data directory."""
    for table in SCHEMAS:
        write_file(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def read_rows(data_dir, table):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]


def read_graph_lists(data_dir):
    """Read the node ids and valid (src, dst) edges from ``data_dir``."""
    ids = {row[0] for row in read_rows(data_dir, "user_nodes")}
    edges = [row[:2] for row in read_rows(data_dir, "contact_edges")]
    return sorted(ids), [(src, dst) for src, dst in edges if src in ids and dst in ids]


def make_graph(spark, ids, edges, labels=None):
    labels = labels or {}
    nodes = pa.table(
        {
            "node_id": pa.array(ids, pa.int64()),
            "label": pa.array([labels.get(node, -1) for node in ids], pa.int32()),
        }
    )
    endpoints = {
        "src": pa.array([src for src, _ in edges], pa.int64()),
        "dst": pa.array([dst for _, dst in edges], pa.int64()),
    }
    return Graph(
        spark.createDataFrame(nodes), spark.createDataFrame(pa.table(endpoints))
    )


def make_edge_case_tables(seed=7):
    """Generate edge cases the data contract allows: extreme ids, nulls, duplicates, unusual codes."""
    rng = random.Random(seed)
    users = [
        -(2**63),
        -5,
        0,
        2**31,
        2**53 + 1,
        2**63 - 1,
        *rng.sample(range(1, 10**12), 74),
    ]
    new_users = [-77, 11, 2**40]
    unknown_users = [None, 13, -(2**40)]

    def make_profile():
        values = [
            rng.choice([-1.0, 0.0, -0.0, rng.random(), rng.gauss(0, 50)])
            for _ in range(16)
        ]
        values.append(2.5)
        invalid = [
            [*values[:3], bad, *values[4:]]
            for bad in (None, math.nan, math.inf, -math.inf)
        ]
        return rng.choice([None, [], values[:5], values * 3, *invalid, *[values] * 24])

    def make_label():
        return rng.choice([0, 0, 0, 1, 1, -1, -1, 2, None])

    def make_contact(pool):
        src = rng.choice([*pool, *unknown_users])
        dst = rng.choice([users[3], src, *rng.choices([*pool, *unknown_users], k=5)])
        return (
            src,
            dst,
            rng.choice([0, 3, 11, 12, -2, None]),
            rng.choice([-1, 1, 2, 9, 730, None]),
        )

    def make_timestamp():
        return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(
            hours=rng.choice([0, 13, 24, 47]), microseconds=rng.choice([-1, 0])
        )

    def with_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 4)
        return rng.sample(rows, len(rows))

    clusters = [users[:9], users[5:25], users[30:33], users[40:44]]
    contacts = [make_contact(cluster) for cluster in clusters[:2] for _ in range(60)]
    contacts += [
        (*rng.sample(cluster, 2), 1, 5) for cluster in clusters[2:] for _ in range(7)
    ]
    contacts += [
        (src, dst, 0, 3) for src, dst in zip(users[45:69], users[46:70], strict=True)
    ]
    feed = [make_contact(users + new_users * 4) for _ in range(40)] + [
        (users[0], unknown_users[1], 0, 731)
    ]
    scores = [
        (
            rng.choice(users[:30]),
            run_id,
            0 if run_id == 5 else make_label(),
            rng.choice([0.0, 0.0, 1.0, 0.5, None, math.nan]) if run_id != 4 else 0.0,
            rng.choice(
                [
                    0.0,
                    -0.0,
                    0.5,
                    0.5,
                    rng.random(),
                    rng.random(),
                    None,
                    math.nan,
                    math.inf,
                ]
            ),
        )
        for run_id, n_rows in {-1: 150, 2**40: 12, 4: 40, 5: 20}.items()
        for _ in range(n_rows)
    ]
    return {
        "user_nodes": [(user, make_profile(), make_label()) for user in users],
        "contact_edges": with_duplicates([*contacts, (new_users[0], users[31], 2, 4)]),
        "split_masks": [
            (
                rng.choice([*users, 13]),
                rng.choice([*["train"] * 4, "valid", "test", "Train", ""]),
            )
            for _ in range(110)
        ],
        "model_scores": with_duplicates(scores) + [(0, -1, 1, 1.0, 0.5)] * 40,
        "edge_feed": with_duplicates(
            [(2**35 + i, *message, make_timestamp()) for i, message in enumerate(feed)]
        ),
        "node_updates": with_duplicates(
            [
                (
                    i - 9,
                    rng.choice([*users[:8], *new_users, None]),
                    make_profile(),
                    make_label(),
                    rng.choice([make_timestamp(), make_timestamp(), None]),
                )
                for i in range(60)
            ]
        ),
    }
