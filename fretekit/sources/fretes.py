"""The delivery export: positions, repeats, parsing, quarantine and column profile.

The export arrives as Parquet files whose columns are all text.  Each raw row gets
``linha``, its 0-based position in the whole input (files in path order, rows in
file order), taken from Parquet's row index so that no sort of the data is
needed.  Exact repeated rows are collapsed to their first copy; only rows whose
hash occurs more than once are grouped for that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fretekit.functions.parsing import clean_text, parse_date, parse_number

# Raw export header -> clean column name, in export order.
RENAME = {
    "id_fatura": "fatura",
    "id_transporte": "transporte",
    "dt_doc_faturamento": "data_faturamento",
    "nm_centro_origem_unidade": "centro_origem",
    "dc_centro_unidade_descricao": "descricao_centro",
    "rota_uf_origem_uf_destino": "rota_uf",
    "rota_meso_origem_meso_destino": "rota_mesoregiao",
    "rota_micro_origem_micro_destino": "rota_microregiao",
    "rota_muni_origem_muni_destino": "rota_municipio",
    "nm_transportadora_aux": "transportadora",
    "id_transportadora": "id_transportadora",
    "nm_modal": "modal",
    "nm_tipo_rodovia": "tipo_rodovia",
    "nm_veiculo": "tipo_veiculo",
    "vl_volume_ton": "volume_ton",
    "vl_frete_geral_brl": "frete_brl",
    "vl_distancia_km": "distancia_km",
    "vl_preco_frete_ton": "preco_ton",
    "vl_preco_frete_ton_km": "preco_ton_km",
}
RAW_COLUMNS = tuple(RENAME)
CLEAN_OF = RENAME
RAW_OF = {v: k for k, v in RENAME.items()}
NUMERIC = ("volume_ton", "frete_brl", "distancia_km", "preco_ton", "preco_ton_km")
TEXT = tuple(c for c in RENAME.values() if c not in NUMERIC and c != "data_faturamento")

# Clean delivery columns in output order.
DELIVERY_COLUMNS = ("linha",) + tuple(RENAME.values()) + ("tku", "preco_ref")

# Reasons for rejecting a raw row, in the order they are tested.
REJECT_DATE = "DATA_INVALIDA"
REJECT_VOLUME = "VOLUME_INVALIDO"
REJECT_DISTANCE = "DISTANCIA_INVALIDA"
REJECT_FREIGHT = "FRETE_INVALIDO"

# Above this many input files the file-offset table is joined without a broadcast.
MAX_BROADCAST_FILES = 200_000

# Up to this many hashes of repeated rows are sent to every task; with more, all rows are grouped.
MAX_REPEATED = 10_000_000


def require_columns(df: DataFrame, columns) -> DataFrame:
    """Fail early, naming every required column the input lacks."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df


def with_positions(df: DataFrame, name: str = "linha") -> DataFrame:
    """Add the 0-based position of every row in the whole Parquet input.

    One file: the row index is the position.  Several files: per-file row counts
    (one small row per file, bounded by the file listing) give each file's
    offset, joined back by broadcast when the listing is not huge.
    """
    files = df.inputFiles()
    index = F.col("_metadata.row_index")
    if len(files) <= 1:
        return df.withColumn(name, index)
    tagged = df.select("*", F.col("_metadata.file_path").alias("_arquivo"), index.alias("_pos"))
    counts = tagged.groupBy("_arquivo").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_arquivo").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_arquivo", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    if len(files) <= MAX_BROADCAST_FILES:
        offsets = F.broadcast(offsets)
    return (tagged.join(offsets, "_arquivo")
            .withColumn(name, F.col("_base") + F.col("_pos"))
            .drop("_arquivo", "_pos", "_base"))


def spread(df: DataFrame) -> DataFrame:
    """Give a narrow input (fewer partitions than cores, e.g. one large row group) every core.

    Large inputs already arrive in many splits and are left as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_export(spark: SparkSession, path, required=RAW_COLUMNS) -> DataFrame:
    """Read the raw export (a Parquet file, folder or list of them) with ``linha``."""
    paths = [path] if isinstance(path, str) else list(path)
    df = spark.read.parquet(*paths)
    require_columns(df, required)
    return spread(with_positions(df.select(*[F.col(c).cast("string") for c in RAW_COLUMNS])))


def is_footer(date_text: Column, route_text: Column) -> Column:
    """The totals line: neither an invoice date nor a municipal route."""
    return clean_text(date_text).isNull() & clean_text(route_text).isNull()


def distinct_raw(raw: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct raw row (per ``keys``, such as a site): first ``linha`` and ``copias``."""
    return (raw.groupBy(*keys, *RAW_COLUMNS)
            .agg(F.min("linha").alias("linha"), F.count(F.lit(1)).alias("copias")))


def first_copies(raw: DataFrame) -> DataFrame:
    """The rows of ``distinct_raw``, without moving rows that have no copy.

    A row whose hash occurs only once is distinct.  The others, which may be copies, are compared by all columns.
    """
    coded = raw.withColumn("_codigo", F.xxhash64(*RAW_COLUMNS))
    repeated = coded.groupBy("_codigo").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("_codigo").persist()
    if repeated.count() > MAX_REPEATED:
        repeated.unpersist()
        return distinct_raw(raw)
    known = F.broadcast(repeated)
    once = coded.join(known, "_codigo", "left_anti").select(*RAW_COLUMNS, "linha", F.lit(1).cast("long").alias("copias"))
    # kept, so that later filters do not parse all rows once more to find these few
    return once.unionByName(distinct_raw(coded.join(known, "_codigo", "left_semi")).persist())


def parse_rows(rows: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Clean names and types next to the raw texts the quarantine reports."""
    cols = [F.col(k) for k in keys] + [F.col("linha")]
    if "copias" in rows.columns:
        cols.append(F.col("copias"))
    for raw, clean in RENAME.items():
        if clean in NUMERIC:
            cols.append(parse_number(raw).alias(clean))
        elif clean == "data_faturamento":
            cols.append(parse_date(raw).alias(clean))
        else:
            cols.append(clean_text(raw).alias(clean))
    texts = {"data_texto": "dt_doc_faturamento", "volume_texto": "vl_volume_ton",
             "distancia_texto": "vl_distancia_km", "frete_texto": "vl_frete_geral_brl"}
    cols += [F.col(raw).alias(alias) for alias, raw in texts.items()]
    cols.append(is_footer(F.col("dt_doc_faturamento"), F.col("rota_muni_origem_muni_destino")).alias("_rodape"))
    return rows.select(*cols)


def reject_reason() -> Column:
    """First failed validity test of a parsed row, null for a valid delivery."""
    return (F.when(F.col("data_faturamento").isNull(), REJECT_DATE)
            .when(F.coalesce(F.col("volume_ton") <= 0, F.lit(True)), REJECT_VOLUME)
            .when(F.coalesce(F.col("distancia_km") <= 0, F.lit(True)), REJECT_DISTANCE)
            .when(F.coalesce(F.col("frete_brl") <= 0, F.lit(True)), REJECT_FREIGHT))


def with_prices(df: DataFrame) -> DataFrame:
    """tku = freight / (tons * km); preco_ref = supplied ton-km price when positive, else tku."""
    tku = F.try_divide(F.col("frete_brl"), F.col("volume_ton") * F.col("distancia_km"))
    return (df.withColumn("tku", tku)
            .withColumn("preco_ref", F.when(F.col("preco_ton_km") > 0, F.col("preco_ton_km"))
                        .otherwise(F.col("tku"))))


def parsed_export(raw: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Distinct raw rows, parsed, footer removed, with ``motivo`` (null when kept)."""
    parsed = parse_rows(distinct_raw(raw, keys) if keys else first_copies(raw), keys).filter(~F.col("_rodape")).drop("_rodape")
    return parsed.withColumn("motivo", reject_reason())


def clean_deliveries(raw: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Valid deliveries: dated, positive tons, km and freight; one per distinct raw row (per ``keys``)."""
    kept = parsed_export(raw, keys).filter(F.col("motivo").isNull())
    return with_prices(kept).select(*keys, *DELIVERY_COLUMNS)


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Quarantine: every distinct raw row that is not a delivery and not the footer."""
    return (parsed_export(raw).filter(F.col("motivo").isNotNull())
            .select("linha", "copias", "motivo", "fatura", "rota_municipio",
                    "data_texto", "volume_texto", "distancia_texto", "frete_texto"))


def silver_rows(raw: DataFrame) -> DataFrame:
    """Distinct raw rows without all-empty rows, names normalised, values untouched."""
    cols = [c for c in raw.columns if c != "linha"]
    names = [c.strip().lower().replace(" ", "_") for c in cols]
    distinct = raw.select(*cols).dropDuplicates().na.drop(how="all")
    return distinct.toDF(*names)


def null_profile(raw: DataFrame) -> DataFrame:
    """Per raw column: filled, null and blank counts over every row, in one pass."""
    cols = [c for c in raw.columns if c != "linha"]
    aggs = []
    for c in cols:
        v = F.col(c)
        aggs += [F.count_if(v.isNotNull() & (F.trim(v) != "")).alias(f"{c}__p"),
                 F.count_if(v.isNull()).alias(f"{c}__n"),
                 F.count_if(v.isNotNull() & (F.trim(v) == "")).alias(f"{c}__v")]
    wide = raw.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__p`, `{c}__n`, `{c}__v`" for c in cols)
    return wide.selectExpr(f"stack({len(cols)}, {stack}) as (coluna, preenchidos, nulos, vazios)")
