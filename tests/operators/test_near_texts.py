import itertools
import random

from callblotter.operators.near_texts import find_one_edit_edges
from tests import plain
from tests.comparison import collect_rows
from tests.samples import make_df


def test_edges_yield_same_connected_components_as_brute_force(spark):
    rng = random.Random(5)
    long_text = "".join(rng.choices("abc ", k=4000))
    texts = {"".join(rng.choices("abé😀", k=rng.randrange(9))) for _ in range(400)}
    texts |= {
        long_text,
        long_text[:-1],
        long_text[:3000] + "x" + long_text[3000:],
        "yy" + long_text[2:],
    }
    edges = collect_rows(find_one_edit_edges(make_df(spark, zip(texts), "text string")))
    reference_edges = [
        pair for pair in itertools.combinations(texts, 2) if plain.one_edit_apart(*pair)
    ]
    assert all(src == dst or plain.one_edit_apart(src, dst) for src, dst in edges)
    assert plain.connected_components(texts, edges) == plain.connected_components(
        texts, reference_edges
    )
