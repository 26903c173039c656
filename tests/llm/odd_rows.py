"""Small tables with the rows that break text jobs. All texts are made up for the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, at int, words string"


def texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(5)
    vocabulary = ["Alpha", "beta", "gamma,", "délta", "eps#", "zeta", "eta", "THETA", "iota.", "kappa", "ла", "😀"]

    def prose(n: int) -> str:
        return "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "  ", "\n", "\t"]) for _ in range(n))

    shared = "This long line stands in many of the documents, word for word."
    base = " ".join(f"{rng.choice(vocabulary)}{i}" for i in range(120))
    near = [base.replace(f"{i} ", "x ", 1) for i in range(20, 32)]
    rows = [(i, prose(rng.choice([0, 1, 3, 5, 30, 200]))) for i in range(30)]
    rows += [(100 + i, f"{prose(20)}\n  {shared.upper() if i % 2 else shared} \n{prose(5)}\n{shared}") for i in range(7)]
    rows += [(200 + i, x) for i, x in enumerate([base, base, *near])]
    rows += [(300, None), (301, ""), (302, "\n"), (303, " \t "), (304, "one"), (305, "one"), (306, "a b c d"),
             (307, "same words again and so on " * 400), (308, "x" * 20_000), (None, prose(50)), (None, None)]
    return rows + [(0, rows[0][1]), (0, rows[0][1])]


def documents(spark, rows=None):
    """The rows as documents with further columns whose names operators might use themselves."""
    return spark.createDataFrame([(i, x, "en", 1, "w") for i, x in (texts() if rows is None else rows)], SCHEMA)
