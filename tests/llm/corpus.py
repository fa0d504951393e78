"""Small made-up documents for the corpus operator tests."""

import random

WORDS = {
    "en": "the of and house river that with morning water under stone walking bright where little garden through never always".split(),
    "de": "der und nicht straße fluss mit morgen wasser über stein gehen heller wo kleiner garten durch niemals immer schön".split(),
    "fr": "le et maison rivière que avec matin eau sous pierre marcher où petit jardin à travers jamais toujours été".split(),
}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, spans string, node long, n int, size int"


def prose(seed: int, n: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS[lang]) + (f"{rng.randrange(90)}" if rng.random() < 0.3 else "") for _ in range(n))


def odd_texts() -> list:
    """Null, blank, very long and repeated texts, and unusual characters."""
    return [None, "", " \n\t ", "a", "a", "a b", "x" * 20_000, prose(5, 6000), prose(6, 90), prose(6, 90), prose(6, 60) + "\n" + prose(7, 60),
            "É é a—b, ﬁ 日本語 don't '''s <s> <|endoftext|> ##", " a b\u0085c", " ".join(["same"] * 70), "123 456 !!"]


def documents(spark, texts: list, langs: list | None = None, sources: list | None = None):
    """A table with the given texts and further columns whose names operators also use for themselves."""
    rows = [(i * 3, t, langs[i] if langs else None, sources[i] if sources else None, len(t or ""), i % 2, "x", None, 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
