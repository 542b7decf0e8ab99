"""Read and write season logs as headerless UTF-8 text files with one game per line."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from homestand.frames import create_literal_df, union_tables

Paths = str | list[str]
# File or folder paths to infer seasons from, or an explicit mapping from season to paths.
SeasonFiles = Paths | Mapping[int, Paths]

_UUID = "[0-9a-fA-F]{8}(-?[0-9a-fA-F]{4}){3}-?[0-9a-fA-F]{12}"
_YEAR = "((?:18|19|20)[0-9]{2})"
_MONTH_AND_DAY = "(?:0[1-9]|1[0-2])[0-3][0-9]"
_YEARS_IN_PATH = f"""array_union(
    regexp_extract_all(
        regexp_replace(url_decode(_metadata.file_name), '{_UUID}', '_'),
        '(?<![0-9]){_YEAR}(?:{_MONTH_AND_DAY})?(?![0-9])'),
    regexp_extract_all(_metadata.file_path, '/{_YEAR}/[^/]*$')
)"""
_SEASON_OF_FILE = f"""coalesce(
    try_cast(regexp_extract(_metadata.file_path, '^.*/season=(-?[0-9]+)/') AS INT),
    IF(size({_YEARS_IN_PATH}) = 1, INT({_YEARS_IN_PATH}[0]), NULL)
)"""
_MAX_FILES_IN_ERROR = 10


def read_season_files(
    spark: SparkSession, files: SeasonFiles, seasons: Collection[int] | None = None
) -> DataFrame:
    """Read the files into one ``(season, line)`` row per line, including empty lines.

    If ``files`` is a mapping, it assigns paths to seasons explicitly. Otherwise the season is inferred from a
    partition folder such as ``season=2021``, falling back to a year from 1800 to 2099 that appears in the file name
    (alone or in a date) or is the parent folder's name. A missing or ambiguous year raises ``ValueError``, so no
    file is dropped or mislabelled. Files outside the requested ``seasons`` are never opened.
    """
    lines = (
        _read_with_explicit_seasons(spark, files)
        if isinstance(files, Mapping)
        else _read_with_inferred_seasons(spark, files)
    )
    return (
        lines if seasons is None else lines.filter(lines["season"].isin(list(seasons)))
    )


def write_season_files(lines: DataFrame, output_dir: str) -> None:
    """Write ``(season, line)`` rows unchanged to a new folder, partitioned by season."""
    lines.select("season", "line").write.partitionBy("season").text(output_dir)


def _read_with_explicit_seasons(
    spark: SparkSession, paths_by_season: Mapping[int, Paths]
) -> DataFrame:
    dfs = [create_literal_df(spark, [], "season int, line string").limit(0)]
    season_by_file = {}
    for season, paths in paths_by_season.items():
        lines = spark.read.text(paths, recursiveFileLookup=True)
        for file in lines.inputFiles():
            if season_by_file.setdefault(file, season) != season:
                raise ValueError(
                    f"{file} is listed for both {season_by_file[file]} and {season}"
                )
        dfs.append(lines.selectExpr(f"{season:d} AS season", "value AS line"))
    return union_tables(dfs)


def _read_with_inferred_seasons(spark: SparkSession, paths: Paths) -> DataFrame:
    listing = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    if (
        unresolved_files := listing.filter(f"{_SEASON_OF_FILE} IS NULL")
        .select("path")
        .take(_MAX_FILES_IN_ERROR)
    ):
        names = ", ".join(file.path for file in unresolved_files)
        raise ValueError(
            f"cannot tell the season of {names}; say which paths hold which season"
        )
    return spark.read.text(paths, recursiveFileLookup=True).selectExpr(
        f"{_SEASON_OF_FILE} AS season", "value AS line"
    )
