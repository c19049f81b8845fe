"""Customer identity clusters: source ids that likely denote one person.

Text is normalised (Unicode NFC, trimmed, inner white space collapsed, full
lower-case). Two customers are linked by an equal normalised email, or by an
equal normalised name together with an equal normalised city. Clusters are
the connected components of those links; each is named by its smallest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import normalise_identity_text
from ..operators.components import connected_components, star_edges


def customer_identity_clusters(source_customers: DataFrame) -> DataFrame:
    normal = source_customers.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        normalise_identity_text("email_address").alias("email"),
        normalise_identity_text("full_name").alias("name"),
        normalise_identity_text("city").alias("city"),
    ).checkpoint()
    by_email = star_edges(normal.where(F.col("email").isNotNull()).select("customer_id", "email"), "customer_id", "email")
    by_name_city = star_edges(
        normal.where(F.col("name").isNotNull() & F.col("city").isNotNull()).select(
            "customer_id", F.struct("name", "city").alias("name_city")
        ),
        "customer_id",
        "name_city",
    )
    components = connected_components(normal.select("customer_id"), by_email.unionByName(by_name_city), "customer_id")
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return components.join(sizes, "component").select(
        "customer_id", F.col("component").alias("cluster_id"), "cluster_size"
    )
