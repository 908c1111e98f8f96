"""Small synthetic tables with a high proportion of edge cases.

Values are often tied, missing or infinite, one hot key accounts for a third of each table, ids
can be negative, and the CSV text is deliberately corrupted in every way the reader handles.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from riskloom import schema
from riskloom.models.trees import Node
from tests.support import INF, NAN, START_TIME

MODEL_NAMES = ("main", "regularized", "fold_0", "fold_1", "fold_2")
NODE_TYPE = (
    "struct<node_no int, feature string, threshold double, missing_left boolean, left_no int, "
    "right_no int, leaf_value double, train_rows bigint>"
)


def random_tree(
    rng: random.Random, features: list[str], num_splits: int
) -> tuple[Node, ...]:
    """Build a random tree whose leaf values are multiples of 1/1024, so that margins sum exactly."""
    nodes = [Node(0, leaf_value=0.25, train_rows=100_000)]
    for _ in range(num_splits):
        leaf = rng.choice(
            [node for node in nodes if node.feature is None and node.train_rows > 1]
        )
        left_rows = rng.randrange(1, leaf.train_rows)
        nodes[leaf.node_no] = leaf._replace(
            feature=rng.choice(features),
            threshold=rng.randrange(-4, 5) / 2,
            missing_left=rng.random() < 0.5,
            left_no=len(nodes),
            right_no=len(nodes) + 1,
            leaf_value=None,
        )
        for child_rows in (left_rows, leaf.train_rows - left_rows):
            nodes.append(
                Node(
                    len(nodes),
                    leaf_value=rng.randint(-700, 700) / 1024,
                    train_rows=child_rows,
                )
            )
    return tuple(nodes)


def _skewed_choice(rng: random.Random, choices):
    return choices[0] if rng.random() < 1 / 3 else rng.choice(choices)


def _random_timestamp(rng: random.Random) -> datetime:
    return START_TIME + timedelta(seconds=rng.randrange(4))


def _random_label(rng: random.Random) -> int | None:
    return rng.choices([0, 1, None, 2, -1], [20, 8, 1, 1, 1])[0]


def _random_probability(rng: random.Random) -> float | None:
    edge_cases = [
        0.4,
        0.0,
        -0.0,
        0.07,
        0.29,
        0.5,
        0.57,
        0.8,
        1.0,
        0.01015,
        1e-300,
        None,
        NAN,
        -0.1,
        1.5,
    ]
    return _skewed_choice(rng, edge_cases) if rng.random() < 0.7 else rng.random()


def _random_content_rows(rng: random.Random, count: int) -> list[tuple]:
    base_rows = []
    for _ in range(count):
        features = [
            rng.choice([-2.0, -0.5, -0.0, 0.0, 0.5, 1.0, 1.75]) for _ in range(28)
        ]
        measures = [
            float(rng.randrange(12)),
            *features,
            rng.choice([-1.0, -0.5, 0.0, 2.0, 9.5, 80.25]),
        ]
        while rng.random() < 0.25:
            measures[rng.choice([0, 3, 10, 14, 17, 29])] = rng.choice(
                [None, NAN, INF, -INF]
            )
        base_rows.append((*measures, _random_label(rng)))
    rows_with_duplicates = [
        _skewed_choice(rng, base_rows) if rng.random() < 0.5 else row
        for row in base_rows
    ]
    return [
        (
            *(
                rng.choice([None, NAN]) if value is None else value
                for value in row[:-1]
            ),
            row[-1],
        )
        for row in rows_with_duplicates
    ]


def _random_upload_rows(
    rng: random.Random, ids: list[int], history: list[tuple]
) -> list[tuple]:
    rows = []
    for row_id, new_row in zip(ids, _random_content_rows(rng, len(ids))):
        upload_id = _skewed_choice(rng, range(14))
        *measures, amount, label = (
            rng.choice(history) if rng.random() < 0.2 else new_row
        )
        amount = {1: 0.0, 2: None}.get(upload_id, amount)
        memo = rng.choice(
            [None, None, "", " padded ", 'a "quoted", word', "two\nlines"]
        )
        rows.append((row_id, upload_id, *measures, amount, label, memo))
    return rows


def _random_labelled_score(rng: random.Random, score_id: int) -> tuple:
    batch_id = _skewed_choice(rng, range(25))
    time = rng.choice(
        [rng.randrange(9) * 86_400.0] * 9 + [86_399.5, -1.0, 1e10, INF, NAN, None]
    )
    amount = rng.choice([1.5, 20.0, -3.25, INF, NAN, None])
    label = {1: 0, 2: 1}.get(batch_id, _random_label(rng))
    probability = 0.5 if batch_id == 3 else _random_probability(rng)
    return score_id, batch_id, rng.randrange(3), time, amount, probability, label
