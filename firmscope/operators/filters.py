"""Individual explorer filters, for chaining with ``DataFrame.transform``."""

from pyspark.sql import DataFrame

from firmscope.operators.explorer import Amount, Choice, SearchFilters, explore


def filter_name(df: DataFrame, text: str) -> DataFrame:
    """Keep rows whose legal name contains the literal ``text``, ignoring case and accents."""
    return explore(df, SearchFilters(name=text))


def filter_id(df: DataFrame, text: str) -> DataFrame:
    """Keep rows whose unpunctuated ID contains the digits of ``text``; no-op if it has none."""
    return explore(df, SearchFilters(id_fragment=text))


def filter_sector(df: DataFrame, sections: Choice) -> DataFrame:
    """Keep rows whose activity belongs to one of ``sections``. ``df`` must have ``secao``."""
    return explore(df, SearchFilters(sections=sections))


def filter_activity(df: DataFrame, prefix: str) -> DataFrame:
    """Keep rows whose activity code starts with ``prefix`` (division, group, class or code)."""
    return explore(df, SearchFilters(activity_prefix=prefix))


def filter_legal_form(df: DataFrame, values: Choice) -> DataFrame:
    """Keep rows whose legal form is in ``values``."""
    return explore(df, SearchFilters(legal_forms=values))


def filter_head_office(df: DataFrame, kind: str) -> DataFrame:
    """Keep either head offices ('Matriz') or branches ('Filial')."""
    return explore(df, SearchFilters(office_kind=kind))


def filter_partners(
    df: DataFrame, lower: int | None = None, upper: int | None = None
) -> DataFrame:
    """Keep rows whose partner count is between ``lower`` and ``upper``, inclusive."""
    return explore(df, SearchFilters(min_partners=lower, max_partners=upper))


def filter_contact(
    df: DataFrame, email: bool | None = None, phone: bool | None = None
) -> DataFrame:
    """Filter on the presence of an email address and phone number; blanks count as missing."""
    return explore(df, SearchFilters(has_email=email, has_phone=phone))


def filter_regime(df: DataFrame, values: Choice) -> DataFrame:
    """Keep rows whose tax regime is in ``values``."""
    return explore(df, SearchFilters(regimes=values))


def filter_status(df: DataFrame, values: Choice) -> DataFrame:
    """Keep rows whose registration status is in ``values``."""
    return explore(df, SearchFilters(statuses=values))


def filter_size(df: DataFrame, values: Choice) -> DataFrame:
    """Keep rows whose size class is in ``values``."""
    return explore(df, SearchFilters(sizes=values))


def filter_min_capital(df: DataFrame, amount: Amount) -> DataFrame:
    """Keep rows whose share capital is at least ``amount``."""
    return explore(df, SearchFilters(min_capital=amount))


def filter_opened_since(df: DataFrame, year: int) -> DataFrame:
    """Keep establishments opened in ``year`` or later."""
    return explore(df, SearchFilters(opened_since=year))


def filter_municipality(df: DataFrame, names: Choice) -> DataFrame:
    """Keep rows whose municipality exactly matches one of ``names``."""
    return explore(df, SearchFilters(municipalities=names))


def filter_debt(df: DataFrame, lower: Amount, upper: Amount = None) -> DataFrame:
    """Keep rows whose federal debt is at least ``lower`` and, if given, below ``upper``."""
    return explore(df, SearchFilters(min_debt=lower, max_debt=upper))


def filter_markers(df: DataFrame, **markers: bool | None) -> DataFrame:
    """Filter on each named marker column: set (``True``), unset (``False``) or any (``None``)."""
    return explore(df, SearchFilters(markers=markers))


def filter_rd_intensity(df: DataFrame, levels: Choice) -> DataFrame:
    """Keep rows whose R&D intensity is in ``levels``. ``df`` must have ``pd_nivel``."""
    return explore(df, SearchFilters(rd_levels=levels))


def filter_potential(df: DataFrame) -> DataFrame:
    """Keep candidates that are likely taxed on actual profit, based on registry data alone."""
    return explore(df, SearchFilters(potential=True))
