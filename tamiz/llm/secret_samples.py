"""Generate labelled random strings and ordinary identifiers for users without their own training data."""

import random
import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.llm.corpus import sample_by_id_hash, select_texts
from tamiz.runtime import create_small_df

# Character sets commonly used for keys and tokens.
KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase,
    string.digits + string.ascii_letters,
    string.digits + string.ascii_letters + "+/",
    string.digits + string.ascii_letters + "-_",
)

# Words commonly used in variable names, file names and config keys.
IDENTIFIER_WORDS = """
    abstract access account action adapter add address all amount api application archive array async attribute auth
    background backup balance base batch binary block body buffer build button byte cache callback change channel check
    child class client code column command component config connection content context controller copy count create
    current customer data database date debug default delete description development directory display document download
    dynamic element email empty enable engine environment error event exception execute export factory field file filter
    find first flag folder format from function get global graph group handler hash header height helper history host
    http id image index info input instance interface internal is item java job json key language last layout length
    level library limit line link list load local lock log main manager map max member message method min mode model
    module name network new next node number object offset option order output package page parse path payment policy
    pool process product project property provider public query queue read record remove report request resource
    response result row schema search security server service session set size source start state status storage stream
    string system table target task test text thread timeout to type update url user util value version view width
    window with worker write zone
""".split()

_PLAIN_WORD = (
    r"(?<![\p{L}\p{N}+/_=-])(?:[A-Z]?[a-z]{3,40}|[A-Z]{3,40})(?![\p{L}\p{N}+/_=-])"
)


def generate_labelled_samples(
    docs: DataFrame, n_samples: int = 10_000, max_documents: int = 2_000, seed: int = 0
) -> DataFrame:
    """Return ``value`` and ``is_random`` for up to ``n_samples`` each of random strings, identifiers and plain words.

    Random strings are drawn from ``KEY_ALPHABETS``. Identifiers combine common words using standard naming conventions,
    and placeholders made of one repeated letter are added. Plain words are sampled from at most ``max_documents`` of
    ``docs``, so that long words in the corpus's languages are not flagged as random.
    """
    rng = random.Random(seed)
    synthetic = [(_random_identifier(rng), False) for _ in range(n_samples)]
    synthetic += [
        (letter * length, False)
        for letter in string.ascii_letters
        for length in (8, 16, 32)
    ]
    synthetic += [
        ("".join(rng.choices(rng.choice(KEY_ALPHABETS), k=rng.randint(16, 64))), True)
        for _ in range(n_samples)
    ]

    sampled_docs = select_texts(docs).join(
        F.broadcast(sample_by_id_hash(docs.select("doc_id"), max_documents)),
        "doc_id",
        "left_semi",
    )
    words = sampled_docs.select(
        F.explode(F.regexp_extract_all("text", F.lit(_PLAIN_WORD), 0)).alias("value")
    ).distinct()
    words = (
        words.orderBy(F.xxhash64("value"))
        .limit(n_samples)
        .withColumn("is_random", F.lit(False))
    )
    return words.union(
        create_small_df(docs.sparkSession, synthetic, "value string, is_random boolean")
    )


def _random_identifier(rng: random.Random) -> str:
    words = rng.choices(IDENTIFIER_WORDS, k=rng.randint(2, 5))
    if rng.random() < 0.25:
        numbers = [
            f"v{rng.randint(1, 9)}",
            rng.randint(0, 99),
            2 ** rng.randint(3, 10),
            rng.randint(1990, 2039),
        ]
        words.insert(rng.randint(1, len(words)), str(rng.choice(numbers)))
    capitalised = [word.capitalize() for word in words]
    variants = [
        words[0] + "".join(capitalised[1:]),
        "".join(capitalised),
        "_".join(words).upper(),
        "-".join(capitalised),
    ]
    return rng.choice(
        [*variants, *(separator.join(words) for separator in ("", "_", "-", "/"))]
    )
