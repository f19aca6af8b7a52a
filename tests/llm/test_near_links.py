"""Links of near copies in crowded regions, and components of graphs, against brute force."""

import random

from roadflow.llm import components
from roadflow.llm.near_copies import HASHES, ORDERS, near_copies, similar_neighbours


def _least_in_reach(nodes, links):
    label = {node: node for node in nodes}
    for a, b in links:
        low, high = sorted((label[a], label[b]))
        label = {node: low if group == high else group for node, group in label.items()}
    return label


def test_documents_that_share_a_template_keep_their_links(documents):
    """Made-up documents of one template: most overlap by about 0.7, some pairs by more."""
    draw = random.Random(5)
    template = [f"t{n}" for n in range(170)]
    rows = []
    for doc in range(0, 300, 2):
        own = [f"d{doc}w{n}" for n in range(32)]
        rows.append((doc, " ".join(template + own)))
        changed = template + own
        for at in draw.sample(range(len(changed)), doc % 5):
            changed[at] = f"e{doc}"
        rows.append((doc + 1, " ".join(changed)))
    sets = {doc: {tuple(words[i:i + 5]) for i in range(len(words) - 4)} for doc, words in
            ((doc, text.split()) for doc, text in rows)}
    links = [(a, b) for a in sets for b in sets if a < b
             and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    assert len(links) > 100
    found = {row.doc_id: row.component_id for row in near_copies(documents(rows)).collect()}
    assert found == _least_in_reach(sets, links)


def test_pairs_of_a_large_group_grow_with_its_rows(spark):
    """Made-up signatures that differ from one another in about a quarter of their bytes."""
    draw = random.Random(3)
    rows = []
    for doc in range(600):
        signature = bytearray(range(HASHES))
        for at in draw.sample(range(HASHES), 9):
            signature[at] = draw.randrange(100, 256)
        rows.append((doc, bytes(signature)))
    pairs = similar_neighbours(spark.createDataFrame(rows, "doc_id long, signature binary"), 0.85).collect()
    assert len(pairs) <= ORDERS * len(rows)
    assert set(_least_in_reach(range(len(rows)), [(pair.a, pair.b) for pair in pairs if pair.close]).values()) == {0}


def test_components_of_graphs_too_large_for_one_task(spark, monkeypatch):
    draw = random.Random(1)
    edges = [(n, n + 1) for n in range(60)] + [(100, n) for n in range(101, 160)]
    edges += [(draw.randrange(200, 400), draw.randrange(200, 400)) for _ in range(120)]
    wanted = _least_in_reach({node for edge in edges if edge[0] != edge[1] for node in edge}, edges)
    table = spark.createDataFrame(edges, "a long, b long").repartition(7)
    for most in (0, 5, 1 << 18):
        monkeypatch.setattr(components, "ONE_TASK", most)
        found = components.connected_components(table).collect()
        assert {row.node: row.component for row in found} == wanted and len(found) == len(wanted)
