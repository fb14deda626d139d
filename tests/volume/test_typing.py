"""Tests for the size of the code Spark generates to cast CSV fields."""

import re

from sojourn.sources import feeds
from tests.helpers import to_tuples

# Above this bytecode size, the JVM interprets a method instead of JIT-compiling it.
MAX_COMPILED_METHOD_BYTES = 8000


def test_booking_cast_codegen_stays_within_jit_method_size_limit(run, capsys):
    strings_df = run.spark.createDataFrame([("2", "3.0", "4.5", "2024-01-01")])
    raw_df = strings_df.toDF(
        "duration_nights", "n_travelers", "client_age", "landed_at"
    )
    raw_df.write.parquet(f"{run.landing}/reservations.parquet")
    typed_df = run.feed(feeds.RESERVATIONS)
    assert to_tuples(typed_df.select(raw_df.columns[:3])) == [(2, 3, None)]
    typed_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= MAX_COMPILED_METHOD_BYTES
