"""The carrier list.  Carriers, codes and spellings are made up for the tests."""

from collections import Counter, defaultdict

import pytest

from fretekit.operators.carrier_names import carrier_master

SCHEMA = "codigo string, nome string"


def plain_groups(rows):
    """Carriers by merging groups row by row, for names in plain spelling already."""
    group = {}
    for code, name in rows:
        keys = [k for k in (code and "C" + code, name and "N" + name) if k]
        merged = set(keys).union(*[group[k] for k in keys if k in group])
        for k in merged:
            group[k] = merged
    lines, names = Counter(), defaultdict(Counter)
    for code, name in rows:
        if code or name:
            carrier = min(group["C" + code if code else "N" + name])
            lines[carrier] += 1
            if name:
                names[carrier][name] += 1
    return {c: (min(names[c], key=lambda n: (-names[c][n], n)) if names[c] else None,
                sorted(k[1:] for k in group[c] if k[0] == "C"), sorted(k[1:] for k in group[c] if k[0] == "N"), lines[c])
            for c in lines}


def test_spellings_and_chains_of_codes_are_one_carrier(spark):
    rows = [(" 1 ", "Transp  Jubaão"), ("1", "TRANSP JUBAÃO "), (None, "transp jubaão"), ("2", "TRANSP JUBAÃO"), ("2", "B"),
            ("9", " "), ("9", None), (None, "solo"), ("", ""), (None, None)]
    got = {r.identificador: tuple(r)[1:] for r in carrier_master(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {"C1": ("TRANSP JUBAÃO", ["1", "2"], ["B", "TRANSP JUBAÃO"], 5, 5), "C9": (None, ["9"], [], 0, 2),
                   "NSOLO": ("SOLO", [], ["SOLO"], 1, 1)}
    assert carrier_master(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_chain_equals_merging_row_by_row(spark):
    rows = [(str(k % 37 + k // 60), f"N{k // 2}") for k in range(150)] + [(None, f"X{k % 3}") for k in range(7)]
    got = {r.identificador: (r.transportadora, r.codigos, r.nomes, r.linhas)
           for r in carrier_master(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == plain_groups(rows)
