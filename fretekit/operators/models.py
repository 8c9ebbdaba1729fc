"""Models of the ton-km price (MLlib) and of the carrier, with their reports.

Preprocessing (category indexes, ranges, imputation) is fitted once on training
rows inside a ``Pipeline`` and reused unchanged when scoring.  The train/test
split follows a hash of the delivery's own values, so no other delivery, order or
partitioning changes it, and it needs no shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import QuantileDiscretizer, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fretekit.operators import forest, trees
from fretekit.operators.joins import attach_row, join_small
from fretekit.operators.routes import positions_in_group
from fretekit.sources.fretes import RENAME
from fretekit.sources.sinks import run_folder

CATEGORICAL = ("modal", "tipo_rodovia", "tipo_veiculo")
UNKNOWN = "UNKNOWN"
PRICE_NUMERIC = ("volume_ton", "distancia_km", "mes", "trimestre", "ano")
CARRIER_NUMERIC = ("volume_ton", "distancia_km", "tku", "frete_brl", "mes", "trimestre", "ano",
                   "performance", "confiabilidade", "capacidade", "custo_beneficio")
#: Price inputs that take any value; the forest sees in which of ``RANGES`` equally filled ranges they lie.
MEASURES, RANGES = ("volume_ton", "distancia_km"), 32
#: Rows of the table that a price forest is fitted on, unless more combinations of inputs occur, and its partitions, which are
#: fixed because a forest draws its rows by their place.
FIT_ROWS, FIT_PARTITIONS = 400_000, 8
SEED = 42
TRAIN, TEST = "treino", "teste"
#: What the carrier model learns, and the columns it is fitted and tested on.
LABEL = "transportadora_recomendada"
CARRIER_COLUMNS = ("linha", "data_faturamento", LABEL, *CARRIER_NUMERIC, *[f"{c}_cat" for c in CATEGORICAL])


def with_model_columns(d: DataFrame) -> DataFrame:
    """Calendar parts as doubles and categories with UNKNOWN for missing values."""
    out = d.withColumns({
        "mes": F.month("data_faturamento").cast("double"),
        "trimestre": F.quarter("data_faturamento").cast("double"),
        "ano": F.year("data_faturamento").cast("double"),
    })
    return out.withColumns({f"{c}_cat": F.coalesce(F.col(c), F.lit(UNKNOWN)) for c in CATEGORICAL})


def ml_encode(d: DataFrame) -> DataFrame:
    """Per categorical input and category: 0-based alphabetical index and deliveries."""
    tall = d.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("coluna"), F.coalesce(F.col(c), F.lit(UNKNOWN)).alias("categoria"))
        for c in CATEGORICAL])).alias("_c")).select("_c.*")
    g = tall.groupBy("coluna", "categoria").agg(F.count(F.lit(1)).alias("entregas"))
    # One row per (column, category): a small table, ranked per column.
    rank = F.row_number().over(Window.partitionBy("coluna").orderBy("categoria")) - 1
    return g.select("coluna", "categoria", rank.cast("int").alias("indice"), "entregas")


def ml_split(d: DataFrame) -> DataFrame:
    """80/20 train/test assignment (``conjunto``) of every delivery by a hash of its cleaned columns."""
    test = F.pmod(F.xxhash64(*RENAME.values()), F.lit(5)) == 0
    return d.withColumn("conjunto", F.when(test, TEST).otherwise(TRAIN))


def _indexers():
    return StringIndexer(inputCols=[f"{c}_cat" for c in CATEGORICAL], outputCols=[f"{c}_idx" for c in CATEGORICAL],
                         stringOrderType="alphabetAsc", handleInvalid="keep")


def price_features() -> list[str]:
    return list(PRICE_NUMERIC) + [f"{c}_idx" for c in CATEGORICAL]


def _ranged_features() -> list[str]:
    return [f"{c}_faixa" if c in MEASURES else c for c in price_features()]


def fit_price(train: DataFrame, num_trees: int = 100, max_depth: int = 10, seed: int = SEED) -> PipelineModel:
    """Category indexes, ranges, feature vector and a random forest of tku (no input derived from freight).

    A forest splits on ranges of values, so deliveries that agree in all ranges and categories always share a leaf.  They are
    learned from as one row with their mean tku, weighted by their number.  All deliveries count, but the fit works on
    about as many rows as there are combinations.  Where these are few, each is dealt out to several rows, down to single
    deliveries, as every tree draws its rows at random.
    """
    ranges = QuantileDiscretizer(numBuckets=RANGES, inputCols=list(MEASURES), outputCols=[f"{c}_faixa" for c in MEASURES])
    inputs = _ranged_features()
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    prepare = Pipeline(stages=[_indexers(), ranges]).fit(train)
    # ranges are marked as categories, which a forest would put in any order; it shall split them as the numbers they are
    ready = prepare.transform(train).withColumns({f"{c}_faixa": F.col(f"{c}_faixa").alias(f"{c}_faixa", metadata={}) for c in MEASURES})
    shares = max(1, FIT_ROWS // max(1, ready.select(*inputs).distinct().count()))
    keys = [*inputs, "parte"]
    alike = (ready.withColumn("parte", F.pmod(F.xxhash64("linha"), F.lit(shares)))
             .groupBy(*keys).agg(F.avg("tku").alias("tku"), F.count("tku").cast("double").alias("peso"))
             .repartition(FIT_PARTITIONS, *keys).sortWithinPartitions(*keys))
    regressor = RandomForestRegressor(featuresCol="features", labelCol="tku", predictionCol="preco_previsto", weightCol="peso",
                                      numTrees=num_trees, maxDepth=max_depth, seed=seed, cacheNodeIds=True)
    return PipelineModel([*prepare.stages, assembler, regressor.fit(assembler.transform(alike))])


def quoted(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with the model's price ``preco_previsto``; the forest is asked once per combination of ranges and categories."""
    *prepare, assembler, regressor = model.stages
    inputs = _ranged_features()
    ready = PipelineModel(prepare).transform(rows)
    asked = PipelineModel([assembler, regressor]).transform(ready.select(*inputs).distinct())
    return join_small(ready, asked.select(*inputs, "preco_previsto"), inputs)


def regression_metrics(scored: DataFrame, label: str = "tku", prediction: str = "preco_previsto",
                       by: str = "conjunto") -> DataFrame:
    """Rows, MAE, RMSE and R2 per ``by`` group, as aggregate expressions."""
    err = F.col(label) - F.col(prediction)
    g = scored.groupBy(by).agg(F.count(F.lit(1)).alias("linhas"), F.avg(F.abs(err)).alias("mae"),
                               F.sqrt(F.avg(err * err)).alias("rmse"), F.sum(err * err).alias("_sse"),
                               (F.var_pop(label) * F.count(F.lit(1))).alias("_sst"))
    r2 = F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_sst"))
    return g.select(by, "linhas", "mae", "rmse", r2.alias("r2"))


def importances(model: PipelineModel, names: list[str]) -> DataFrame:
    """Feature importances of the fitted forest by name (a few rows, summing to 1)."""
    from pyspark.sql import SparkSession

    values = model.stages[-1].featureImportances.toArray().tolist()
    session = SparkSession.getActiveSession()
    return session.createDataFrame(list(zip(names, values)), "feature string, importancia double")


def train_price_model(d: DataFrame, num_trees: int = 100, max_depth: int = 10):
    """Fit the price forest on training deliveries; returns (model, scored split rows, metrics)."""
    rows = with_model_columns(ml_split(d))
    train = rows.filter(F.col("conjunto") == TRAIN)
    model = fit_price(train, num_trees, max_depth)
    scored = quoted(model, rows)
    return model, scored, regression_metrics(scored)


# Delivery columns that the reports on predictions need.
REPORT_COLUMNS = ("rota_municipio", "transportadora", "volume_ton", "distancia_km")


def predict_price(model: PipelineModel, d: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Score every delivery: predicted tku, difference and percentage over the prediction, and the ``keep`` columns."""
    s = quoted(model, with_model_columns(d))
    diff = F.col("tku") - F.col("preco_previsto")
    return s.select("linha", "tku", "preco_previsto", diff.alias("diferenca"),
                    F.try_divide(100 * diff, F.col("tku")).alias("percentual"), *keep)


def quote_freights(model: PipelineModel, records: DataFrame, limit_pct: float = 10.0) -> DataFrame:
    """Model price of freights landed from the API, and whether they cost over ``limit_pct`` % more.

    Records need a date, tons and distance; road and vehicle are not known, and neither is a mode that the
    model never saw.  Without a freight there is a quote but nothing to compare it with.
    """
    known = model.stages[0].labelsArray[CATEGORICAL.index("modal")]
    modal = F.upper(F.trim("modal"))
    rows = records.filter("data_faturamento is not null and volume_ton > 0 and distancia_km > 0").withColumns({
        "modal": F.when(modal.isin(list(known)), modal), "tipo_rodovia": F.lit(None).cast("string"),
        "tipo_veiculo": F.lit(None).cast("string"),
        "tku": F.when(F.col("frete_brl") > 0, F.col("frete_brl") / (F.col("volume_ton") * F.col("distancia_km")))})
    s = quoted(model, with_model_columns(rows))
    pct = 100 * (F.col("tku") - F.col("preco_previsto")) / F.col("tku")
    return s.select("registro_id", "rota", "transportadora", "tku", "preco_previsto",
                    (F.col("preco_previsto") * F.col("volume_ton") * F.col("distancia_km")).alias("frete_previsto"),
                    pct.alias("percentual"), F.coalesce(pct > limit_pct, F.lit(False)).alias("acima"))


def model_metadata(features: list[str], metrics: DataFrame, **extra) -> str:
    """JSON text describing a saved model: inputs, metrics per set, settings."""
    rows = [r.asDict() for r in metrics.collect()]
    return json.dumps({"features": features, "metrics": rows, **extra}, default=str)


# --- carrier model -------------------------------------------------------------------------


def stratified_split(rows: DataFrame, label: str) -> DataFrame:
    """Test share max(0.2, min(0.5, k/n)); spread evenly inside each class when n >= 2k."""
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(label).alias("k")).first()
    n, k = stats["n"], stats["k"]
    share = max(0.2, min(0.5, k / n)) if n else 0.2
    group = label if n >= 2 * k else "_todos"
    x = positions_in_group(rows.withColumn("_todos", F.lit(0)), group, name="_pos")
    pos = F.col("_pos").cast("double")
    offset = F.pmod(F.xxhash64(F.col(group)), F.lit(1000)).cast("double") / 1000.0
    test = F.floor((pos + 1 + offset) * share) > F.floor((pos + offset) * share)
    return x.withColumn("conjunto", F.when(test, TEST).otherwise(TRAIN)).drop("_pos", "_todos")


def carrier_features() -> list[str]:
    return list(CARRIER_NUMERIC) + [f"{c}_idx" for c in CATEGORICAL]


@dataclass
class CarrierModel:
    """Carrier forest with its preparation: carriers, categories of the inputs, and the ranges of each input."""

    forest: forest.Forest
    carriers: list[str]
    categories: dict[str, list[str]]
    cuts: dict[str, list[float]]

    def ranged(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        return trees.with_ranges(_with_indexes(rows, self.categories), self.cuts, keep)

    def importances(self) -> DataFrame:
        """Feature importances by name, summing to 1."""
        values = self.forest.importances(len(self.cuts))
        return SparkSession.getActiveSession().createDataFrame(list(zip(self.cuts, values)), "feature string, importancia double")

    def save(self, spark: SparkSession, path: str) -> None:
        forest.save(self.forest, {"carriers": self.carriers, "categories": self.categories, "cuts": self.cuts}, spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CarrierModel:
        grown, settings = forest.load(spark, path)
        return cls(grown, **settings)


def _with_indexes(rows: DataFrame, categories: dict[str, list[str]]) -> DataFrame:
    """Alphabetical index of each category; one that is not listed comes after all others."""
    def index(c: str, known: list[str]):
        place = F.array_position(F.array(*[F.lit(v) for v in known]).cast("array<string>"), F.col(f"{c}_cat"))
        return F.when(place > 0, place - 1).otherwise(len(known)).cast("double")

    return rows.withColumns({f"{c}_idx": index(c, known) for c, known in categories.items()})


def carrier_rows(d: DataFrame, labels: DataFrame) -> DataFrame:
    """Every delivery with its carrier label and score card; both are missing without a carrier."""
    return with_model_columns(d.join(labels.drop("mes", "trimestre", "ano"), "linha"))


def carrier_training_rows(rows: DataFrame) -> DataFrame:
    """The deliveries a carrier model can learn from: those with a carrier."""
    return rows.filter(F.col("transportadora_recomendada").isNotNull())


def train_carrier_model(rows: DataFrame, num_trees: int = 200, max_depth: int = 15):
    """Fit the balanced carrier forest; returns (model, scored test rows, per-class report)."""
    split = _kept(stratified_split(rows, LABEL).select("conjunto", *CARRIER_COLUMNS), "carrier_rows")
    model = fit_carrier(split.filter(F.col("conjunto") == TRAIN), num_trees, max_depth)
    scored = predict_carrier(model, split.filter(F.col("conjunto") == TEST), (LABEL,))
    return model, scored, classification_report(scored)


def _kept(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` read back from a new folder of this run, as they are needed several times."""
    rows.write.parquet(path := run_folder(rows.sparkSession, name))
    return rows.sparkSession.read.parquet(path)


def fit_carrier(train: DataFrame, num_trees: int, max_depth: int) -> CarrierModel:
    """Carrier forest in which every carrier weighs the same, fitted on all rows of ``train``."""
    spark = train.sparkSession
    found = train.agg(*[F.array_sort(F.collect_set(f"{c}_cat")).alias(c) for c in CATEGORICAL]).first()
    categories = {c: found[c] for c in CATEGORICAL}
    counts = sorted((r[LABEL], r["count"]) for r in train.groupBy(LABEL).count().collect())
    carriers, n = [c for c, _ in counts], sum(k for _, k in counts)
    # scores are sums whose last digits may change when they are computed again, so no cut lies exactly on one
    cuts = {c: [v + 1e-9 * abs(v) for v in own] for c, own in trees.range_cuts(_with_indexes(train, categories), carrier_features()).items()}
    cuts |= {f"{c}_idx": [float(k) for k in range(len(known))] for c, known in categories.items() if 0 < len(known) < trees.RANGES}
    model = CarrierModel(forest.Forest([], []), carriers, categories, cuts)
    label = spark.createDataFrame(list(zip(carriers, range(len(carriers)))), f"{LABEL} string, label int")
    ranged = model.ranged(train, (LABEL,)).join(F.broadcast(label), LABEL)
    blocks = forest.pack(ranged, n, run_folder(spark, "carrier_blocks"))
    model.forest = forest.fit(blocks, n, [n / (len(counts) * k) for _, k in counts], len(cuts), num_trees, max_depth, SEED)
    return model


def validate_carrier_model(rows: DataFrame, num_trees: int = 200, max_depth: int = 15, folds: int = 5) -> DataFrame:
    """Accuracy of the carrier model on each fold of its training deliveries, by models that did not see the fold.

    Folds take turns within each carrier.  With less than two rows or carriers, one model judges its own rows.
    """
    train = _kept(stratified_split(rows, LABEL).filter(F.col("conjunto") == TRAIN).select(*CARRIER_COLUMNS), "carrier_rows")
    k = min(folds, train.count(), rows.select(LABEL).distinct().count())
    turn = F.pmod(F.col("_pos") + F.xxhash64(LABEL), F.lit(max(k, 1))) + 1
    train = _kept(positions_in_group(train, LABEL, name="_pos").withColumn("dobra", turn.cast("int")).drop("_pos"), "carrier_folds")
    found = []
    for fold in range(1, max(k, 1) + 1):
        own = train.filter(F.col("dobra") == fold)
        model = fit_carrier(train.filter(F.col("dobra") != fold) if k > 1 else train, num_trees, max_depth)
        hit = F.avg((F.col(LABEL) == F.col("transportadora_prevista")).cast("double"))
        found.append((fold, *predict_carrier(model, own, (LABEL,)).agg(F.count(F.lit(1)), hit).first()))
    table = rows.sparkSession.createDataFrame(found, "dobra int, linhas bigint, acuracia double")
    return attach_row(table, table.agg(F.avg("acuracia").alias("acuracia_media"), F.stddev_pop("acuracia").alias("acuracia_desvio")))


def classification_report(scored: DataFrame, label: str = "transportadora_recomendada",
                          predicted: str = "transportadora_prevista") -> DataFrame:
    """Per class precision, recall, F1 and support on the test rows, plus a TOTAL row (accuracy)."""
    pairs = scored.groupBy(F.col(label).alias("a"), F.col(predicted).alias("p")).agg(F.count(F.lit(1)).alias("n"))
    hit = F.when(F.col("a") == F.col("p"), F.col("n")).otherwise(0)
    # every pair counts for its true class, its predicted class, and the total
    parts = F.array(*[F.struct(F.lit(total).alias("total"), c.alias("classe"), own.alias("suporte"), tp.alias("_tp"), n.alias("_np")) for total, c, own, tp, n in (
        (False, F.col("a"), F.col("n"), hit, F.lit(0)), (False, F.col("p"), F.lit(0), F.lit(0), F.col("n")), (True, F.lit("TOTAL"), F.col("n"), hit, F.col("n")))])
    j = pairs.select(F.inline(parts)).groupBy("total", "classe").agg(*[F.sum(c).alias(c) for c in ("suporte", "_tp", "_np")])
    prec = F.coalesce(F.try_divide(F.col("_tp"), F.col("_np")), F.lit(0.0))
    rec = F.coalesce(F.try_divide(F.col("_tp"), F.col("suporte")), F.lit(0.0))
    f1 = F.when(F.col("total"), prec).otherwise(F.coalesce(F.try_divide(2 * prec * rec, prec + rec), F.lit(0.0)))
    return j.select("classe", prec.alias("precisao"), rec.alias("revocacao"), f1.alias("f1"), F.col("suporte").cast("bigint").alias("suporte"))


def predict_carrier(model: CarrierModel, rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Recommended carrier (a class seen in training) and its probability for every delivery, whether it has a carrier or not."""
    found = forest.most_probable(model.ranged(rows, ("linha", *keep)), model.forest, model.carriers, ("linha", *keep), "transportadora_prevista", "confianca")
    return found.select("linha", "transportadora_prevista", "confianca", *keep)


def selection_by_carrier(pred: DataFrame) -> DataFrame:
    """Per recommended carrier: deliveries, mean confidence, volume and mean price."""
    return pred.groupBy("transportadora_prevista").agg(
        F.count(F.lit(1)).alias("entregas"), F.avg("confianca").alias("confianca_media"),
        F.sum("volume_ton").alias("volume_total"), F.avg("tku").alias("tku_medio"))


def selection_by_route(pred: DataFrame) -> DataFrame:
    """Per municipal route: the recommendation for its first delivery, volume and mean price."""
    first = F.min_by(F.struct("transportadora_prevista", "confianca"), F.col("linha"))
    g = pred.groupBy("rota_municipio").agg(first.alias("_f"), F.sum("volume_ton").alias("volume_total"),
                                        F.avg("tku").alias("tku_medio"))
    return g.select("rota_municipio", F.col("_f.transportadora_prevista").alias("transportadora_prevista"),
                    F.col("_f.confianca").alias("confianca"), "volume_total", "tku_medio")


# --- reports against the price model ------------------------------------------------------


def ranked_all(df: DataFrame, order, name: str = "posicao") -> DataFrame:
    """1-based position of every row in a total order, from a distributed sort.

    The rows are range-partitioned and sorted, tagged with Spark's per-partition
    increasing id and checkpointed (so ids and partitions are fixed); each
    partition's row count then gives its offset.  No task sees all rows, and the
    offset table has one row per partition.
    """
    from fretekit.sources.sinks import shared_dir

    shared_dir(df.sparkSession)
    cols = df.columns
    ordered = df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_id"), 33)
    counts = ordered.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_p", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    low = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    j = ordered.withColumn("_p", part).join(F.broadcast(offsets), "_p")
    return j.select((F.col("_off") + low + 1).alias(name), *cols)


def overpriced(pred: DataFrame, limit_pct: float = 10.0) -> DataFrame:
    """Deliveries more than ``limit_pct`` % above the model's price."""
    return pred.filter(F.col("percentual") > limit_pct)


def overprice_opportunities(over: DataFrame) -> DataFrame:
    """Over-priced deliveries, ranked by percentage."""
    j = over.select("linha", "rota_municipio", "transportadora", "tku", "preco_previsto", "percentual")
    return ranked_all(j, [F.desc("percentual"), F.asc("linha")])


def prediction_savings(over: DataFrame) -> DataFrame:
    """What the over-priced deliveries would save at the predicted price."""
    return over.agg(F.count(F.lit(1)).alias("entregas"),
                 F.coalesce(F.sum((F.col("tku") - F.col("preco_previsto")) * F.col("volume_ton")
                                  * F.col("distancia_km")), F.lit(0.0)).alias("economia_brl"),
                 F.sum("volume_ton").alias("volume_total"))


def top_overpriced(over: DataFrame, n: int = 10) -> DataFrame:
    """The routes and carriers with the highest mean over-price."""
    g = (over.groupingSets([["rota_municipio"], ["transportadora"]], "rota_municipio", "transportadora")
         .agg(F.avg("percentual").alias("percentual_medio"), F.sum("volume_ton").alias("volume_total"),
              F.count(F.lit(1)).alias("entregas"), F.grouping_id().alias("_g")))
    g = g.select(F.when(F.col("_g") == 1, "rota").otherwise("transportadora").alias("dimensao"),
                 F.when(F.col("_g") == 1, F.col("rota_municipio")).otherwise(F.col("transportadora")).alias("valor"),
                 "percentual_medio", "volume_total", "entregas")
    w = Window.partitionBy("dimensao").orderBy(F.desc("percentual_medio"), F.asc_nulls_last("valor"))
    return (g.withColumn("posicao", F.row_number().over(w)).filter(F.col("posicao") <= n)
            .select("dimensao", "posicao", "valor", "percentual_medio", "volume_total", "entregas"))


def top_savings_routes(over: DataFrame, n: int = 10) -> DataFrame:
    """The routes that would save most, with the carrier that accounts for most of it."""
    j = over.withColumn("economia", (F.col("tku") - F.col("preco_previsto")) * F.col("volume_ton") * F.col("distancia_km"))
    per_carrier = j.groupBy("rota_municipio", "transportadora").agg(
        F.sum("economia").alias("_e"), F.sum("volume_ton").alias("_v"))
    best = F.min_by("transportadora", F.struct((-F.col("_e")).alias("e"), F.col("transportadora").alias("t")))
    routes = per_carrier.groupBy("rota_municipio").agg(
        F.sum("_e").alias("economia_total"), F.sum("_v").alias("volume_total"), best.alias("transportadora"))
    top = routes.orderBy(F.desc("economia_total"), F.asc("rota_municipio")).limit(n)
    pos = F.row_number().over(Window.orderBy(F.desc("economia_total"), F.asc("rota_municipio")))
    return top.select(pos.alias("posicao"), "rota_municipio", "economia_total", "volume_total", "transportadora")
