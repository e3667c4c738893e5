"""MinHash signatures (Broder 1997) and LSH bucketing for the bigram sets of names."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from firmweave.functions.text import ALL_BIGRAMS

HASH_FAMILY = (
    "least place of a bigram in the order of 1,296 draws from PCG64([seed, slot])"
)


def signature(cleaned_name: Column | str, num_hashes: int, seed: int) -> Column:
    """Compute ``num_hashes`` MinHash values for a cleaned name of at least two characters.

    The probability that two names match at a given index equals their Jaccard similarity. Each
    value depends only on the name, index and seed, so a shorter signature is a prefix of a longer
    one. Spark higher-order functions are too slow for dozens of hashes per name, so this uses
    NumPy lookup tables.
    """
    vocab = np.frombuffer("".join(ALL_BIGRAMS).encode(), "<u2")
    random_keys = [
        np.random.PCG64([seed, i]).random_raw(len(vocab)) for i in range(num_hashes)
    ]
    perms = np.argsort(np.argsort(random_keys)).astype(np.int16)

    def compute_signatures(names: pa.Array) -> pa.Array:
        code_lookup = np.zeros(1 << 16, np.intp)
        code_lookup[vocab] = np.arange(len(vocab))
        text = "".join(names.to_pylist()).encode()
        lengths = pc.binary_length(names).to_numpy()
        byte_pairs = np.ndarray(len(text), "<u2", text + b" ", strides=1)
        codes = code_lookup[np.delete(byte_pairs, np.cumsum(lengths) - 1)]
        offsets = np.cumsum(lengths - 1) - (lengths - 1)
        minhashes = np.column_stack(
            [np.minimum.reduceat(perm[codes], offsets) for perm in perms]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(names) + 1) * num_hashes, minhashes.ravel()
        )

    return F.arrow_udf(compute_signatures, "array<smallint>")(cleaned_name)


def lsh_bucket_sql(signature_col: str, table_idx: str, band_width: int) -> str:
    """Build SQL that hashes a signature's band of ``band_width`` values for table ``table_idx``."""
    band_values = (
        f"{signature_col}[{table_idx} * {band_width} + {i}]" for i in range(band_width)
    )
    return f"xxhash64({', '.join(band_values)})"
