"""Check that nearest-neighbour search shuffles compact dictionary codes instead of full vectors."""

from pairscore.functions import codebook
from pairscore.operators.similarity import nearest_neighbours
from pairscore.operators.text import TextWeights
from tests.costs import bytes_moved, make_synthetic_graph


def test_dictionary_encoding_preserves_neighbours_and_reduces_shuffle(
    spark, monkeypatch
):
    papers, _ = make_synthetic_graph(spark, papers=400, words=300)
    prepared = TextWeights.fit(papers, ()).transform(papers)
    with bytes_moved(spark) as encoded_bytes:
        neighbours = sorted(nearest_neighbours(prepared, keep=2, quality=0).collect())
    monkeypatch.setattr(codebook, "MAX_ENTRIES", 50)
    with bytes_moved(spark) as unencoded_bytes:
        assert (
            sorted(nearest_neighbours(prepared, keep=2, quality=0).collect())
            == neighbours
        )
    assert (
        len(neighbours) == 800
        and encoded_bytes["shuffled"] < unencoded_bytes["shuffled"] / 2
    )
