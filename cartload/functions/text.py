"""Free-text normalisation."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf, regexp_replace, trim


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text, strip accents, and collapse and trim whitespace."""

    # Spark has no Unicode normalisation. The UDF is nested so that it is pickled by
    # value, and executors don't need this package installed.
    @pandas_udf("string")
    def to_lower_nfd(values: pd.Series) -> pd.Series:
        return values.astype("string").str.lower().str.normalize("NFD")

    unaccented = regexp_replace(to_lower_nfd(text), r"\p{M}+", "")
    return trim(regexp_replace(unaccented, r"[ \t\r\n]+", " "))
