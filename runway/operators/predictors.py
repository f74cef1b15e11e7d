"""Which further facts improve a least-squares model, singly and all together.

All models come from one scan. A row's categories would make it a long, sparse vector of
zeros and ones. The products of all those vectors, summed over the table, are just counts of
how often two categories meet, and sums of the numbers within each category. Tasks add them
up before the shuffle, and only they reach the Spark driver, which solves every model from
them.

The sums are whole numbers, so nothing is lost in them: the number of independent terms
is exact, and so is what lies between a column and its mean, however large the mean is.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runway.operators.layout import literal_table

NONE, ALL = "none", "all"
#: Categories of all columns together, at most; the driver holds a square matrix of them.
MOST_CATEGORIES = 2_000
#: Independence of whole numbers is decided modulo this prime.
_PRIME = (1 << 31) - 1

RESULT = [("added", "string"), ("num_rows", "bigint"), ("num_terms", "int"), ("r2", "double"), ("adjusted_r2", "double")]


def category_sums(df: DataFrame, numbers: Sequence[str], categories: Sequence[str]) -> DataFrame:
    """``i, a, j, b`` with ``n``, the rows that have category a in column i and b in column j, and their sums.

    ``s0, s1, ...`` are sums of the ``numbers``, and ``p0, p1, ...``, given once, those of
    their products. Null is a category like any other.
    """
    whole = "struct(-1 as i, cast(null as string) as a, -1 as j, cast(null as string) as b)"
    pairs = [f"struct({i} as i, cast(`{categories[i]}` as string) as a, {j} as j, cast(`{categories[j]}` as string) as b)"
             for i, j in combinations_with_replacement(range(len(categories)), 2)]
    cells = df.selectExpr(*[f"cast(`{c}` as bigint) as x{k}" for k, c in enumerate(numbers)], f"inline(array({', '.join([whole, *pairs])}))")
    products = list(combinations_with_replacement(range(len(numbers)), 2))
    sums = [F.expr(f"sum(case when i = j then x{k} end)").alias(f"s{k}") for k in range(len(numbers))]
    sums += [F.expr(f"sum(case when i < 0 then cast(x{k} * x{m} as decimal(19, 0)) end)").alias(f"p{at}") for at, (k, m) in enumerate(products)]
    return cells.groupBy("i", "a", "j", "b").agg(F.count("*").alias("n"), *sums)


def _gram(rows: list, numbers: int) -> tuple[np.ndarray, list[int]]:
    """The summed products of all columns as whole numbers, and where each column comes from.

    Columns are the constant, the numbers and then the categories, whose origins count on from the numbers'.
    """
    names = sorted({(r["i"], r["a"]) for r in rows if r["i"] >= 0 and r["i"] == r["j"]}, key=lambda c: (c[0], c[1] is not None, c[1]))
    if len(names) > MOST_CATEGORIES:
        raise ValueError(f"{len(names)} categories are more than the {MOST_CATEGORIES} that one model can have")
    at = {name: 1 + numbers + k for k, name in enumerate(names)}
    gram = np.zeros((1 + numbers + len(names),) * 2, object)
    for r in rows:
        if r["i"] < 0:
            gram[0, 0] = r["n"]
            for k in range(numbers):
                gram[0, 1 + k] = gram[1 + k, 0] = int(r[f"s{k}"])
            for p, (k, m) in enumerate(combinations_with_replacement(range(numbers), 2)):
                gram[1 + k, 1 + m] = gram[1 + m, 1 + k] = int(r[f"p{p}"])
            continue
        a, b = at[r["i"], r["a"]], at[r["j"], r["b"]]
        gram[a, b] = gram[b, a] = r["n"]
        if r["i"] == r["j"]:
            gram[0, a] = gram[a, 0] = r["n"]
            for k in range(numbers):
                gram[1 + k, a] = gram[a, 1 + k] = int(r[f"s{k}"])
    return gram, [*range(-1, numbers), *[numbers + i for i, _ in names]]


def independent_columns(gram: np.ndarray) -> list[int]:
    """The first columns that no earlier ones add up to, from the summed products of whole numbers."""
    left, found = (gram % _PRIME).astype(np.int64), []
    for k in range(len(left)):
        if left[k, k]:
            found.append(k)
            factor = left[:, k] * pow(int(left[k, k]), -1, _PRIME) % _PRIME
            factor[k] = 0
            left = (left - factor[:, None] * left[k] % _PRIME) % _PRIME
    return found


def explained(gram: np.ndarray, label: int, terms: Sequence[int]) -> float | None:
    """R-squared of the label on independent ``terms``, of which the first is the constant."""
    centred = lambda i, j: float(gram[i, j] * gram[0, 0] - gram[0, i] * gram[0, j])
    total, terms = centred(label, label), list(terms[1:])
    if not total:
        return None
    size = np.sqrt([centred(i, i) for i in terms])
    alike = np.array([[centred(i, j) for j in terms] for i in terms]).reshape(len(terms), -1) / np.outer(size, size)
    with_label = np.array([centred(i, label) for i in terms]) / size / np.sqrt(total)
    return float(min(max(with_label @ np.linalg.solve(alike, with_label), 0.0), 1.0)) if terms else 0.0


def compare_predictors(df: DataFrame, label: str, predictor: str, numbers: Sequence[str], categories: Sequence[str]) -> DataFrame:
    """One row for each of: nothing added to ``predictor``, each further column alone, and all together.

    Every model is fitted by ordinary least squares with an intercept on all rows; label,
    predictor and ``numbers`` are whole numbers without nulls. ``num_terms`` counts the linearly
    independent terms, intercept included. R-squared is null for a constant label, its
    adjusted form also where there are as many terms as rows.
    """
    numeric = [label, predictor, *numbers]
    gram, origins = _gram(category_sums(df, numeric, categories).collect(), len(numeric))
    n = int(gram[0, 0])
    added = {NONE: [], **{c: [k] for k, c in enumerate([*numbers, *categories], 2)}, ALL: list(range(2, len(numeric) + len(categories)))}
    rows = []
    for name, extra in added.items():
        columns = np.array([k for k, origin in enumerate(origins) if origin in (-1, 1, *extra)])
        terms = columns[independent_columns(gram[np.ix_(columns, columns)])].tolist() if n else []
        r2 = explained(gram, 1, terms) if n else None
        adjusted = None if r2 is None or n == len(terms) else 1 - (1 - r2) * (n - 1) / (n - len(terms))
        rows.append([name, n, len(terms), r2, adjusted])
    for row in rows:  # rounding must not put a smaller model above the one that holds it
        row[3] = row[3] if row[3] is None else min(row[3], rows[-1][3])
    return literal_table(df.sparkSession, RESULT, rows)
