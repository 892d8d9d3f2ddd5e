"""Declared schemas of the two catalog tables.

The landing files carry headerless comma-separated rows whose field k is
column k of these schemas.  The types follow the catalog's declared DDL:
NUMBER(19,0) and NUMBER(10,0) are 64-bit integers, NUMBER(5,0) 32-bit,
NUMBER(3,0) 16-bit, every float a double (fluxes near 1e-29 need it), and
char(34) a string.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG, INT, SHORT, DOUBLE, STRING = (
    T.LongType(), T.IntegerType(), T.ShortType(), T.DoubleType(), T.StringType())


def _cols(dtype, names: str) -> list[tuple[str, T.DataType]]:
    return [(n, dtype) for n in names.split()]


# Source (detections) columns in declared order: 107 columns.
SOURCE_COLUMNS: list[tuple[str, T.DataType]] = (
    _cols(LONG, "sourceId scienceCcdExposureId")
    + _cols(SHORT, "filterId")
    + _cols(LONG, "objectId movingObjectId procHistoryId")
    + _cols(DOUBLE, "ra raSigmaForDetection raSigmaForWcs decl declSigmaForDetection declSigmaForWcs")
    + _cols(LONG, "htmId20")
    + _cols(DOUBLE, """
        xFlux xFluxSigma yFlux yFluxSigma raFlux raFluxSigma declFlux declFluxSigma
        xPeak yPeak raPeak declPeak xAstrom xAstromSigma yAstrom yAstromSigma
        raAstrom raAstromSigma declAstrom declAstromSigma raObject declObject
        taiMidPoint taiRange psfFlux psfFluxSigma apFlux apFluxSigma modelFlux modelFluxSigma
        petroFlux petroFluxSigma instFlux instFluxSigma nonGrayCorrFlux nonGrayCorrFluxSigma
        atmCorrFlux atmCorrFluxSigma apDia Ixx IxxSigma Iyy IyySigma Ixy IxySigma
        psfIxx psfIxxSigma psfIyy psfIyySigma psfIxy psfIxySigma
        e1_SG e1_SG_Sigma e2_SG e2_SG_Sigma resolution_SG shear1_SG shear1_SG_Sigma
        shear2_SG shear2_SG_Sigma sourceWidth_SG sourceWidth_SG_Sigma""")
    + _cols(INT, "shapeFlag_SG")
    + _cols(DOUBLE, "snr chi2 sky skySigma")
    + _cols(INT, "extendedness")
    + _cols(DOUBLE, """
        flux_Gaussian flux_Gaussian_Sigma flux_ESG flux_ESG_Sigma sersicN_SG sersicN_SG_Sigma
        radius_SG radius_SG_Sigma flux_flux_SG_Cov flux_e1_SG_Cov flux_e2_SG_Cov
        flux_radius_SG_Cov flux_sersicN_SG_Cov e1_e1_SG_Cov e1_e2_SG_Cov e1_radius_SG_Cov
        e1_sersicN_SG_Cov e2_e2_SG_Cov e2_radius_SG_Cov e2_sersicN_SG_Cov
        radius_radius_SG_Cov radius_sersicN_SG_Cov sersicN_sersicN_SG_Cov""")
    + _cols(INT, "flagForAssociation")
    + _cols(LONG, "flagForDetection")
    + _cols(INT, "flagForWcs")
)

# Source columns declared NOT NULL.
SOURCE_NOT_NULL = frozenset(
    "sourceId filterId procHistoryId ra raSigmaForWcs decl declSigmaForWcs htmId20 "
    "taiMidPoint snr chi2".split())

# The 33 per-band columns of Object, repeated for each band u g r i z y.
_BAND_COLUMNS: list[tuple[str, T.DataType]] = (
    _cols(LONG, "NumObs")
    + _cols(INT, "Extendedness")
    + _cols(DOUBLE, """
        VarProb RaOffset_PS RaOffset_PS_Sigma DeclOffset_PS DeclOffset_PS_Sigma
        RaDeclOffset_PS_Cov RaOffset_SG RaOffset_SG_Sigma DeclOffset_SG DeclOffset_SG_Sigma
        RaDeclOffset_SG_Cov LnL_PS LnL_SG Flux_PS Flux_PS_Sigma Flux_ESG Flux_ESG_Sigma
        Flux_Gaussian Flux_Gaussian_Sigma Timescale EarliestObsTime LatestObsTime
        SersicN_SG SersicN_SG_Sigma E1_SG E1_SG_Sigma E2_SG E2_SG_Sigma Radius_SG Radius_SG_Sigma""")
    + _cols(LONG, "Flags")
)
BANDS = "ugrizy"

# Object (sky_objects) columns in declared order: 29 general, 6 x 33 per band, 2 chunk ids.
OBJECT_COLUMNS: list[tuple[str, T.DataType]] = (
    _cols(LONG, "objectId")
    + _cols(STRING, "iauId")
    + _cols(DOUBLE, "ra_PS ra_PS_Sigma decl_PS decl_PS_Sigma radecl_PS_Cov")
    + _cols(LONG, "htmId20")
    + _cols(DOUBLE, """
        ra_SG ra_SG_Sigma decl_SG decl_SG_Sigma radecl_SG_Cov raRange declRange
        muRa_PS muRa_PS_Sigma muDecl_PS muDecl_PS_Sigma muRaDecl_PS_Cov parallax_PS parallax_PS_Sigma""")
    + _cols(SHORT, "canonicalFilterId")
    + _cols(INT, "extendedness")
    + _cols(DOUBLE, "varProb earliestObsTime latestObsTime meanObsTime")
    + _cols(LONG, "flags")
    + [(band + name, dtype) for band in BANDS for name, dtype in _BAND_COLUMNS]
    + _cols(LONG, "chunkId subChunkId")
)

# Object columns declared NOT NULL.
OBJECT_NOT_NULL = frozenset("objectId ra_PS decl_PS htmId20".split())


def struct_of(columns: list[tuple[str, T.DataType]], not_null=frozenset()) -> T.StructType:
    return T.StructType([T.StructField(n, t, n not in not_null) for n, t in columns])


SOURCE_SCHEMA = struct_of(SOURCE_COLUMNS, SOURCE_NOT_NULL)
OBJECT_SCHEMA = struct_of(OBJECT_COLUMNS, OBJECT_NOT_NULL)


class CatalogKind:
    """What a landing line holds: its columns, required ones and position fields."""

    def __init__(self, name, columns, not_null, ra, decl, key):
        self.name = name
        self.columns = columns
        self.not_null = not_null
        self.ra = ra
        self.decl = decl
        self.key = key
        names = [n for n, _ in columns]
        self.ra_field = names.index(ra)
        self.decl_field = names.index(decl)
        self.header = ",".join(names)

    @property
    def n_fields(self) -> int:
        return len(self.columns)

    @property
    def schema(self) -> T.StructType:
        return struct_of(self.columns, self.not_null)


SOURCE = CatalogKind("source", SOURCE_COLUMNS, SOURCE_NOT_NULL, "ra", "decl", "sourceId")
OBJECT = CatalogKind("object", OBJECT_COLUMNS, OBJECT_NOT_NULL, "ra_PS", "decl_PS", "objectId")

# A few columns that summarize a detection, used by the narrow result views.
SOURCE_SUMMARY = ["sourceId", "scienceCcdExposureId", "filterId", "objectId", "ra", "decl",
                  "taiMidPoint", "psfFlux", "flagForDetection"]
OBJECT_SUMMARY = ["objectId", "iauId", "ra_PS", "decl_PS", "htmId20", "rNumObs", "rFlux_PS",
                  "chunkId", "subChunkId"]
