"""Dependencies of a 12-row table with repeated rows, against hand-checked answers."""

import pytest

from fdscope import Delta, Exact, Soft, discover

TOY_ROWS = [
    # I1, I2, S1, S2, N1, N2, copies
    (0, 0, "a", "a", 1.1, 1.1, 2),
    (0, 0, "a", "a", 1.2, 1.2, 1),
    (1, 1, "b", "b", 2.1, 2.1, 1),
    (1, 1, "b", "b", 2.2, 2.2, 1),
    (1, 2, "b", "a", 2.2, 2.3, 1),
    (2, 2, "c", "c", 3.2, 3.2, 4),
    (2, 2, "c", "c", 3.1, 3.1, 1),
    (2, 1, "c", "a", 3.1, 3.1, 1),
]

EXACT = ("I1->S1; N1->I1; N1->S1; N2->I1; N2->N1; N2->S1; S1->I1; I1,I2->S2; I1,S2->I2; "
         "I2,N1->N2; I2,N1->S2; I2,N2->S2; I2,S1->S2; I2,S2->I1; I2,S2->S1; N1,S2->I2; "
         "N1,S2->N2; N2,S2->I2; S1,S2->I2")
SOFT_TABLE = ("I1->I2; I1->S1; I1->S2; I2->I1; I2->S1; I2->S2; N1->I1; N1->I2; N1->N2; N1->S1; "
              "N1->S2; N2->I1; N2->I2; N2->N1; N2->S1; N2->S2; S1->I1; S1->I2; S1->S2; S2->I1; "
              "S2->I2; S2->S1")
DELTA_DECIMAL = ("I1->N1; N1->I1; N1->N2; N2->I1; N2->N1; S1->I1; S1->N1; I1,I2->N2; I1,S2->I2; "
                 "I1,S2->N2; I2,S1->N2; I2,S2->I1; I2,S2->N1; I2,S2->N2; N1,S2->I2; N2,S2->I2; "
                 "S1,S2->I2; S1,S2->N2")
DELTA_FLOAT = ("N1->I1; N1->N2; N2->I1; N2->N1; S1->I1; I1,S2->I2; I2,S2->I1; N1,S2->I2; "
               "N2,S2->I2; S1,S2->I2")


def parse(text):
    return {tuple(p.strip().split("->")) for p in text.split(";")}


@pytest.fixture(scope="module")
def toy(spark):
    rows = [r[:6] for r in TOY_ROWS for _ in range(r[6])]
    return spark.createDataFrame(rows, "I1 int, I2 int, S1 string, S2 string, N1 double, N2 double")


def found(df):
    return {(r.lhs, r.rhs) for r in df.collect()}


def test_exact(toy):
    assert found(discover(toy, Exact())) == parse(EXACT)


def test_soft_per_group_equals_exact_here(toy):
    assert found(discover(toy, Soft(0.8))) == parse(EXACT)


def test_soft_whole_table(toy):
    assert found(discover(toy, Soft(0.8, scope="table"))) == parse(SOFT_TABLE)


def test_delta_decimal(toy):
    assert found(discover(toy, Delta(0.1))) == parse(DELTA_DECIMAL)


def test_delta_float(toy):
    assert found(discover(toy, Delta(0.1, arithmetic="float"))) == parse(DELTA_FLOAT)


def test_all_holding_counts(toy):
    assert discover(toy, Exact(), minimal=False).count() == 84
    assert discover(toy, Soft(0.8, scope="table"), minimal=False).count() == 122
    assert discover(toy, Delta(0.1), minimal=False).count() == 76
    assert discover(toy, Delta(0.1, arithmetic="float"), minimal=False).count() == 55
