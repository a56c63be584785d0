"""Small document tables made up for the tests, and plain words from them."""

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
SYLLABLES = "ka lo mi ren tu sha vor el an dis pe qu".split()


def word(rng: random.Random) -> str:
    return "".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 4)))


def prose(rng: random.Random, words: int) -> str:
    return " ".join(word(rng) for _ in range(words))


def documents(spark, texts, first_id=0):
    rows = [(first_id + i, t, "en", f"src{i % 3}", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def plain_words(text: str | None) -> list[str]:
    """Lower-cased A-Z, cut at ASCII white space."""
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def alnum(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


#: Texts that readers trip over: none, blank, very long, other scripts, special tokens, repeats.
ODD_TEXTS = [None, "", " \n\t ", "a", "x " * 30_000, "ß Σ É 漢字     end", "<|endoftext|> it's 12,5 <|ENDOFTEXT|>.", "same text here", "same text here"]
