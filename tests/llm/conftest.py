import os
import re
import struct
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from sentencepiece import SentencePieceProcessor

from txn_analytics.llm.vocabulary import DEFAULT_MODEL, Vocabulary, load_vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return load_vocabulary()


@pytest.fixture(scope="session")
def library_model() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


@pytest.fixture(scope="session")
def unigram_file(library_model, tmp_path_factory) -> str:
    """Write a unigram model file with the public model's pieces and synthetic scores that sum exactly in float32."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    # These numbers come from the model's protobuf schema: piece types, then the trainer and normaliser fields.
    type_checks = {
        2: library_model.is_unknown,
        3: library_model.is_control,
        6: library_model.is_byte,
    }
    unigram_with_byte_fallback = b"\x18\x01\x98\x02\x01"
    keep_whitespace = b"\x20\x00"
    fields = []
    for piece_id in range(len(library_model)):
        piece_type = next(
            (
                type_id
                for type_id, has_type in type_checks.items()
                if has_type(piece_id)
            ),
            1,
        )
        score = struct.pack("<f", -4 - piece_id**3 % 32749 / 4096)
        piece_field = encode_field(1, library_model.id_to_piece(piece_id).encode())
        fields.append(
            encode_field(1, piece_field + b"\x15" + score + bytes([0x18, piece_type]))
        )
    path = tmp_path_factory.mktemp("models") / "unigram.model"
    path.write_bytes(
        b"".join(
            [
                *fields,
                encode_field(2, unigram_with_byte_fallback),
                encode_field(3, keep_whitespace),
            ]
        )
    )
    return str(path)


@pytest.fixture
def without_python(spark, monkeypatch) -> Iterator[None]:
    """Fail the test if the plan of any collect or Parquet write has a Python UDF, cross join or nested loop join."""
    plans, df_class = [], type(spark.range(0))

    def with_plan_capture(action, get_df):
        def wrapper(target, *args, **kwargs):
            plans.append(get_df(target)._jdf.queryExecution().executedPlan().toString())
            return action(target, *args, **kwargs)

        return wrapper

    monkeypatch.setattr(
        df_class, "collect", with_plan_capture(df_class.collect, lambda df: df)
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        with_plan_capture(DataFrameWriter.parquet, lambda writer: writer._df),
    )
    yield
    assert plans and not re.search(
        "EvalPython|InPandas|InArrow|Cartesian|NestedLoop", "".join(plans)
    )
