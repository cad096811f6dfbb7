"""City name normalization."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf


def normalize_name(column: str) -> Column:
    """Trim spaces from a name, lowercase it and apply Unicode NFC normalization. Accents are preserved.

    Spark has no built-in normalization, so this uses a pandas UDF. Apply it to distinct names, not to every reading.
    """

    @pandas_udf("string")
    def normalize_udf(names: pd.Series) -> pd.Series:
        return names.str.strip(" ").str.lower().str.normalize("NFC")

    return normalize_udf(column)
