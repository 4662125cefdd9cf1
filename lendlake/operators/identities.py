"""People behind client and customer ids: ids that recorded links connect, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.operators.application_history import application_latest_status
from lendlake.operators.attribution import distinct_links
from lendlake.sinks.files import staged

# Ids of both kinds in one column; customers come first in order, so the least of an identity is a customer.
_CUSTOMER, _CLIENT = "0", "1"


def _nearest(pairs: DataFrame) -> DataFrame:
    """(node, least): each node of ``pairs`` (node, other) with the least of itself and its neighbours."""
    return pairs.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))


def connected_nodes(edges: DataFrame) -> DataFrame:
    """(node, root): every node of ``edges`` (node, other) but the roots, with the least node it is connected to.

    Each round ties all larger neighbours of a node to its least neighbour, then all
    smaller ones, which shortens every chain until only stars around the roots are
    left.  Rounds grow with the logarithm of the longest chain.  Joins on a node with very
    many neighbours are split by adaptive execution; no task holds them all.
    """
    edges = staged(edges.where("node != other").select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
                   .distinct(), "connected_nodes")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = (both.join(_nearest(both), "node").where("other > node")
                  .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        least = _nearest(larger)
        smaller = larger.join(least, "node").where("other != least").select(F.col("other").alias("node"), F.col("least").alias("other"))
        edges = staged(smaller.unionByName(least.select("node", F.col("least").alias("other"))).distinct(), "connected_nodes")
        before, state = state, edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == before:
            return edges.withColumnRenamed("other", "root")


def customer_identities(links: DataFrame) -> DataFrame:
    """Every linked client and customer id with its identity, named by the identity's least customer_id.

    Links without one of the ids are left out; repeated links change nothing.
    """
    edges = distinct_links(links).select(F.concat(F.lit(_CLIENT), "client_id").alias("node"), F.concat(F.lit(_CUSTOMER), "customer_id").alias("other"))
    members = connected_nodes(edges)
    roots = members.select(F.col("root").alias("node"), "root").distinct()
    kind = F.when(F.substring("node", 1, 1) == _CUSTOMER, "customer").otherwise("client")
    text = lambda node: F.substring(node, F.lit(2), F.length(node))
    return members.unionByName(roots).select(kind.alias("kind"), text(F.col("node")).alias("id"), text(F.col("root")).alias("identity_id"))


CUSTOMER_IDENTITIES_SQL = """
WITH RECURSIVE links AS (
  SELECT DISTINCT client_id, customer_id FROM client_links WHERE client_id IS NOT NULL AND customer_id IS NOT NULL),
steps AS (SELECT DISTINCT a.customer_id AS source, b.customer_id AS target FROM links a JOIN links b USING (client_id)),
reached AS (
  SELECT source, target FROM steps
  UNION
  SELECT r.source, s.target FROM reached r JOIN steps s ON s.source = r.target),
named AS (SELECT source AS customer_id, MIN(target) AS identity_id FROM reached GROUP BY 1)
SELECT 'customer' AS kind, customer_id AS id, identity_id FROM named
UNION ALL
SELECT 'client', client_id, MIN(identity_id) FROM links JOIN named USING (customer_id) GROUP BY client_id
"""


def customer_profiles(links: DataFrame, calls: DataFrame, apps: DataFrame) -> DataFrame:
    """One row per person: ids, calls received, applications filed and money granted.

    A person is an identity of ``customer_identities``; an id without a link is a person of
    its own.  Calls and applications are first totalled per id.
    """
    known = staged(customer_identities(links), "customer_identities")
    open_now = F.col("decision_status").isin("pending", "manual_review")
    of_clients = calls.where("client_id is not null").groupBy(F.lit("client").alias("kind"), F.col("client_id").alias("id")).agg(
        F.count(F.lit(1)).alias("n_calls"), F.max("call_time").alias("last_call_time"))
    of_customers = application_latest_status(apps).where("customer_id is not null").groupBy(
        F.lit("customer").alias("kind"), F.col("customer_id").alias("id")).agg(
        F.count(F.lit(1)).alias("n_applications"), F.count_if(open_now).alias("n_open"), F.sum("approved_amount").alias("total_approved"))
    totals = of_clients.unionByName(of_customers, allowMissingColumns=True)
    people = known.join(totals, ["kind", "id"], "full")
    # An identity is named by a customer; an id without links stands for itself, apart by its kind.
    person = [F.when(F.col("identity_id").isNull(), F.col("kind")).otherwise("customer").alias("of"), F.coalesce("identity_id", "id").alias("name")]
    ids = lambda kind: F.when(F.col("kind") == kind, F.col("id"))
    count = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    return people.groupBy(*person).agg(
        F.min(ids("customer")).alias("customer_id"), F.min(ids("client")).alias("client_id"),
        F.count(ids("customer")).alias("n_customers"), F.count(ids("client")).alias("n_clients"), count("n_calls"),
        F.max("last_call_time").alias("last_call_time"), count("n_applications"), count("n_open"),
        F.sum("total_approved").alias("total_approved")).drop("of", "name")


CUSTOMER_PROFILES_SQL = f"""
WITH known AS ({CUSTOMER_IDENTITIES_SQL}),
latest AS (SELECT * FROM loan_applications WHERE application_id IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY application_id ORDER BY event_time DESC NULLS LAST,
    decision_status DESC NULLS LAST, approved_amount DESC NULLS LAST, customer_id DESC NULLS LAST) = 1),
rows AS (
  SELECT 'client' AS kind, client_id AS id, 1 AS call, call_time, 0 AS application, 0 AS open, NULL AS approved
  FROM call_table WHERE client_id IS NOT NULL
  UNION ALL
  SELECT 'customer', customer_id, 0, NULL, 1, COALESCE(decision_status IN ('pending', 'manual_review'), FALSE)::INT, approved_amount
  FROM latest WHERE customer_id IS NOT NULL
  UNION ALL
  SELECT kind, id, 0, NULL, 0, 0, NULL FROM known),
people AS (SELECT *, COALESCE('customer ' || identity_id, kind || ' ' || id) AS person FROM rows LEFT JOIN known USING (kind, id))
SELECT MIN(id) FILTER (WHERE kind = 'customer') AS customer_id, MIN(id) FILTER (WHERE kind = 'client') AS client_id,
       COUNT(DISTINCT id) FILTER (WHERE kind = 'customer') AS n_customers, COUNT(DISTINCT id) FILTER (WHERE kind = 'client') AS n_clients,
       SUM(call) AS n_calls, MAX(call_time) AS last_call_time, SUM(application) AS n_applications, SUM(open) AS n_open,
       SUM(approved) AS total_approved
FROM people GROUP BY person
"""
