"""Risk that spreads from known fraud along the shared use of cards and terminals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.plans.ingest import resolved_fraud_labels
from ledgerwatch.sources.scratch import store
from ledgerwatch.sources.tables import RawTables

#: Share of a risk that comes from its partners; the rest comes from its own known fraud.
SPREAD = 0.85
#: The search ends when a further step would change no risk by more than this share of it.
TOLERANCE = 1e-6


def card_terminal_risk(messages: DataFrame, labels: DataFrame) -> DataFrame:
    """Risk of every card and terminal that were used together, from 0 to 1.

    It is 0.15 if fraud is known on the card or terminal, plus 0.85 times the mean risk of its
    partners. So it is above 0 wherever a chain of partners leads to known fraud. Rows without a
    card or terminal tell of known fraud but link nothing; repeated rows count once.

    The equations are solved by Chebyshev iteration, which gains half a decimal digit a round;
    small risks far from known fraud must settle too before it ends. Each step joins the links
    with a stored table, so Spark can split the links of a busy terminal.
    """
    frauds = labels.filter("fraud_flag = 1").select("transaction_id").distinct().withColumn("fraud", F.lit(1))
    uses = store(messages.join(frauds, "transaction_id", "left").select("card_id", "terminal_id", F.coalesce("fraud", F.lit(0)).alias("fraud")), "uses")
    links = store(uses.dropna(subset=["card_id", "terminal_id"]).select("card_id", "terminal_id").distinct(), "links")

    def things(key: str) -> DataFrame:
        known = uses.groupBy(key).agg((F.max("fraud") == 1).alias("known_fraud"))
        return store(links.groupBy(key).agg(F.count("*").alias("partners")).join(known, key), key)

    def spread(to: DataFrame, key: str, risks: DataFrame, other: str) -> DataFrame:
        means = links.join(risks.select(other, "risk"), other).groupBy(key).agg(F.avg("risk").alias("mean"))
        return to.join(means, key).withColumn("next", (1 - SPREAD) * F.col("known_fraud").cast("int") + SPREAD * F.col("mean")).drop("mean")

    cards, terminals = things("card_id"), things("terminal_id").withColumns({"risk": F.lit(0.0), "last": F.lit(0.0)})
    # two steps, to the cards and back, shrink an error by at least this factor
    shrink = SPREAD**2
    reach = shrink / (2 - shrink)
    weight = 1.0
    while True:
        card_risks = store(spread(cards, "card_id", terminals, "terminal_id").withColumnRenamed("next", "risk"), "card-risk")
        terminals = store(spread(terminals, "terminal_id", card_risks, "card_id"), "terminal-risk")
        if terminals.filter(F.abs(F.col("next") - F.col("risk")) > TOLERANCE * F.col("risk")).isEmpty():
            break
        ahead = 2 / (2 - shrink) * (F.col("next") - F.col("risk")) + F.col("risk") - F.col("last")
        terminals = terminals.select("terminal_id", "partners", "known_fraud", (weight * ahead + F.col("last")).alias("new"), F.col("risk").alias("last")).withColumnRenamed("new", "risk")
        weight = 1 / (1 - reach**2 * weight / (2 if weight == 1 else 4))
    row = lambda kind, risk: [F.lit(kind).alias("kind"), F.col(f"{kind}_id").alias("id"), "partners", "known_fraud", F.col(risk).alias("risk")]
    return card_risks.select(*row("card", "risk")).unionByName(terminals.select(*row("terminal", "next")))


def card_terminal_risk_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawTables(spark, folder)
    return card_terminal_risk(raw.card_messages(), resolved_fraud_labels(raw.fraud_reports()))
