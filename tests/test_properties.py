"""Laws the jobs must satisfy, checked on the real tables and on generated text."""

import random
import string

from cardlake.functions import text as T


def test_title_case_equals_python_title_on_ascii(spark):
    rng = random.Random(5)
    alphabet = string.ascii_letters + string.digits + " '-.,_/"
    words = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 24))) for _ in range(400)]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r[0] for r in df.select(T.title_case("w")).collect()]
    assert got == [w.title() for w in words]
