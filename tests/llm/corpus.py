"""Small made-up documents for the tests, odd ones included."""

ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "don't stop, it's the 1st of 2026!", "  two  spaces   and\ttabs \n\n lines ",
    "no-break space   em　wide", "é combined ́ alone", "<|endoftext|>x <|ENDOFTEXT|> a<|startoftext|>b",
    "emoji 👩‍👩‍👧 and 漢字かな交じり文 without spaces", "x" * 3000, "word " * 400, "Ünïcödé ΣΑΣ ΟΔΟΣ İstanbul",
    "#* $ % & | < > symbols\nline\nline\nline\n", "\x1c\x1d control \x85 \x00 zero", "tab\x0bvt\x0cff\rcr",
    "abc " * 3 + "  \n \n x", "12 345 6.7e8", "'s 't 'll 've",
]


def documents(spark, texts, **more):
    """Documents numbered from 0; more columns as lists."""
    names = ["doc_id", "text", *more]
    kinds = {"lang": "string", "source": "string", "n_chars": "long"}
    schema = ", ".join(["doc_id long", "text string", *[f"{n} {kinds.get(n, 'long')}" for n in more]])
    rows = list(zip(range(len(texts)), texts, *more.values(), strict=True))
    assert len(names) == schema.count(",") + 1
    return spark.createDataFrame(rows, schema)


def prose(seed, words=120, vocabulary=3000):
    """Invented text: random words of random letters."""
    import random

    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def look_alikes(size=4096):
    """Two different strings of two letters that agree under any sum of powers modulo 2**64."""
    bits = [bin(i).count("1") % 2 for i in range(size)]
    return "".join("ab"[b] for b in bits), "".join("ba"[b] for b in bits)
