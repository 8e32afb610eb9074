"""Age bands used to group customers in the demographic reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band labels and their lower age bounds. The outer bands are open: any age
# below 20 is '[10,20)' and any age of 60 or more is '[60,70]'.
AGE_BANDS = [
    ("[10,20)", None),
    ("[20,30)", 20),
    ("[30,40)", 30),
    ("[40,50)", 40),
    ("[50,60)", 50),
    ("[60,70]", 60),
]


def age_band(age: Column | str) -> Column:
    """Band label of an age; a null age gives a null band (no catch-all)."""
    age = F.col(age) if isinstance(age, str) else age
    expr = F.when(age < 20, F.lit(AGE_BANDS[0][0]))
    for label, low in AGE_BANDS[1:-1]:
        expr = expr.when(age < low + 10, F.lit(label))
    last_label, last_low = AGE_BANDS[-1]
    return expr.when(age >= last_low, F.lit(last_label))
