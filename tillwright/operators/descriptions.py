"""Build the short Spanish product descriptions that are embedded for search."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.text import translate_label

# Shopper-facing Spanish translations of catalog labels, keyed by column.
SPANISH_LABELS = {
    "category": {
        "Bikes": "bicicleta",
        "Accessories": "accesorio",
        "Clothing": "ropa",
        "Components": "componente",
    },
    "subcategory": {
        "Mountain Bikes": "de montaña",
        "Road Bikes": "de ruta",
        "Touring Bikes": "de turismo",
        "Helmets": "casco",
        "Gloves": "guantes",
        "Jerseys": "jersey",
    },
    "color": {
        "Black": "negro",
        "White": "blanco",
        "Red": "rojo",
        "Blue": "azul",
        "Yellow": "amarillo",
        "Silver": "plateado",
    },
    "sales_class": {
        "High": "más vendido",
        "Medium": "venta regular",
        "Low": "venta ocasional",
    },
}


def with_description(
    products: DataFrame, translations: Mapping[str, Mapping[str, str]] = SPANISH_LABELS
) -> DataFrame:
    """Add a `description` such as "bicicleta de ruta Aero 7 color rojo talla 52 estrella", skipping null parts."""

    def translate_column(column: str) -> Column:
        return translate_label(F.col(column), translations.get(column, {}))

    parts = (
        translate_column("category"),
        translate_column("subcategory"),
        "product_name",
        F.concat(F.lit("color "), translate_column("color")),
        F.concat(F.lit("talla "), "size"),
        translate_column("sales_class"),
    )
    return products.withColumn("description", F.concat_ws(" ", *parts))
