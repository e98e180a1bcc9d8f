from __future__ import annotations

import random
from itertools import pairwise

import pytest

from hamsift.llm import components
from hamsift.llm.components import connected_components
from hamsift.sizing import small_table


@pytest.mark.parametrize("links_per_task", [20, 1000])
def test_finds_components_in_chain_star_and_cycle_graphs(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    chain = random.Random(1).sample(range(100, 160), 60)
    star = [(999, leaf) for leaf in range(500, 900)]
    edges = [*pairwise(chain), *star, (-5, -3), (-3, -5), (-5, -3), (7, 7), (None, 8)]
    actual = dict(
        connected_components(small_table(spark, edges, "a long, b long")).collect()
    )
    expected = dict.fromkeys(chain, 100) | dict.fromkeys([*range(500, 900), 999], 500)
    assert actual == expected | {-5: -5, -3: -5}
