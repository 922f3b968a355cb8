"""Column formatters shared by the alert and record encoders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def one_decimal(x: Column) -> Column:
    """Text of a positive double with one decimal, rounded half up from its
    exact binary value (so 2.65, stored as 2.6499999..., gives "2.6" and
    1.25 gives "1.3").

    ``format_string('%.1f')`` rounds the shortest decimal form instead, which
    differs near ties.  The double is split into an integer mantissa ``m`` and a
    power of two ``2^-k`` (both exact), and ``10 * m / 2^k`` is rounded with
    integer arithmetic.  Values outside ``[2^-10, 2^52)`` fall back to
    ``format_string``.
    """
    guess = F.floor(F.log2(x)).cast("int")
    e = (
        F.when(F.pow(F.lit(2.0), guess) > x, guess - 1)
        .when(F.pow(F.lit(2.0), guess + 1) <= x, guess + 1)
        .otherwise(guess)
    )
    k = F.lit(52) - e
    mantissa = (x * F.pow(F.lit(2.0), k)).cast("long")
    scale = F.call_function("shiftleft", F.lit(1).cast("long"), k)
    tenfold = mantissa * 10
    q = F.call_function("shiftright", tenfold, k)
    q = F.when((tenfold - F.call_function("shiftleft", q, k)) * 2 >= scale, q + 1).otherwise(q)
    exact = F.concat((q / 10).cast("long").cast("string"), F.lit("."), (q % 10).cast("string"))
    in_range = (x >= 2.0**-10) & (x < 2.0**52)
    return F.when(in_range, exact).otherwise(F.format_string("%.1f", x))


def uuid_from(*parts: Column) -> Column:
    """A UUID-shaped hex string derived from the parts (stable across reruns)."""
    h = F.md5(F.concat_ws("\u0001", *[p.cast("string") for p in parts]))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )
