"""Model panel temperature rise above ambient, as a per-plant baseline to detect sensor drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    greatest,
    lit,
    regr_intercept,
    regr_slope,
    sqrt,
    var_pop,
    when,
)

from sunsieve.functions.numbers import value_at
from sunsieve.operators.skew import join_lookup

MIN_SAMPLES = 30
# Quantity -> (sensor name substring, minimum valid value, maximum valid value).
QUANTITIES = {
    "cell": ("temp_de_celula", -30, 130),
    "air": ("temp_del_aire", -30, 130),
    "irradiance": ("plano_inclinado", 50, 1300),
}


def fit_heating_model(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fit a per-plant least-squares regression of cell minus air temperature on irradiance."""
    positions = catalog.groupBy("plant_id").agg(
        *(
            F.min(
                when(col("column_name").contains(substring), col("sensor_pos"))
            ).alias(name)
            for name, (substring, _, _) in QUANTITIES.items()
        )
    )
    samples = join_lookup(readings, positions.dropna())
    for name, (_, min_value, max_value) in QUANTITIES.items():
        samples = samples.withColumn(name, value_at(col("sensor_values"), col(name)))
        samples = samples.filter(col(name).between(min_value, max_value))
    temp_rise = (col("cell") - col("air")).cast("double")
    irradiance = col("irradiance").cast("double")
    slope = regr_slope(temp_rise, irradiance)
    residual_variance = var_pop(temp_rise) - slope * covar_pop(temp_rise, irradiance)
    return (
        samples.groupBy("plant_id")
        .agg(
            count("*").alias("samples"),
            regr_intercept(temp_rise, irradiance).alias("intercept"),
            slope.alias("slope"),
            sqrt(greatest(residual_variance, lit(0.0))).alias("rmse"),
            (F.min("irradiance") < F.max("irradiance")).alias("varied"),
        )
        .filter((col("samples") >= MIN_SAMPLES) & col("varied"))
        .drop("varied")
    )
