"""Build encoded feature names and map them back to their source features."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from battedball.domain import CATEGORICAL_FEATURES, NUMERIC_FEATURES


def scaled_name(feature: str) -> str:
    """Return the name of a numeric feature after imputation and scaling."""
    return f"num__{feature}"


def indicator_name(feature: str, category: str) -> str:
    """Return the name of the one-hot indicator for one category of a feature."""
    return f"cat__{feature}_{category}"


def source_feature(encoded_name: Column) -> Column:
    """Return the source feature for an encoded name, or null if none matches."""
    return F.coalesce(
        *(F.when(encoded_name == scaled_name(name), name) for name in NUMERIC_FEATURES),
        *(
            F.when(encoded_name.startswith(indicator_name(name, "")), name)
            for name in CATEGORICAL_FEATURES
        ),
    )
