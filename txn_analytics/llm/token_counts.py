"""Count tokens under a SentencePiece model without materializing them.

Texts are split into pre-tokens wherever no vocabulary piece spans two adjacent bytes. The distinct pre-tokens of a
few megabytes of text are inserted into one trie, and forward scores are computed once per shared prefix. A
document's token count is the sum of the counts stored at its pre-tokens' terminal nodes.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, lit, struct

from txn_analytics.llm.max_plus import CHUNK_CHARS, map_spans
from txn_analytics.llm.texts import make_text_udf, tokenize
from txn_analytics.llm.trie import Trie
from txn_analytics.llm.vocabulary import SCORE_UNIT, Vocabulary


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Replace ``text`` with ``n_tokens`` and ``log_probability``, the length and score of its Viterbi segmentation.

    Returns one row per input row, including duplicates and rows with nulls; empty input returns no rows. Other
    columns pass through unless they share a name with an output column. A null or empty text gets 0 for both. Ties
    go to the segmentation with the longest trailing pieces. Texts longer than ``chunk_chars`` are processed in
    spans, so even a single arbitrarily long word is supported.
    """

    def count_block(texts: pa.LargeBinaryArray) -> pa.Array:
        pre_tokens = tokenize(texts, vocabulary.joins, keep_spaces=True)
        trie = Trie(pre_tokens.distinct, vocabulary)
        counts, scores = (
            pre_tokens.totals(values[trie.terminals])
            for values in (trie.counts, trie.scores)
        )
        return pa.StructArray.from_arrays(
            [counts, scores * SCORE_UNIT], ["n_tokens", "log_probability"]
        )

    def sum_spans(spans: Column) -> Column:
        zeros = {"n_tokens": lit(0).cast("long"), "log_probability": lit(0.0)}
        sums = (
            aggregate(spans[name], zero, lambda acc, x: acc + x).alias(name)
            for name, zero in zeros.items()
        )
        return struct(*sums)

    count_udf = make_text_udf(count_block, "n_tokens long, log_probability double")
    return map_spans(docs, vocabulary, count_udf, sum_spans, chunk_chars)
