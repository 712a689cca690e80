"""Site settings of the register: base URL, phrases, patterns, labels and aliases.

Everything that is specific to the register's pages lives here, so the jobs can be
pointed at another copy of the site by building a different ``SiteConfig``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Labels of a detail page, as whole lines, and the field each one fills. Two spellings
# of the register-type label share one field.
DETAIL_LABELS: tuple[tuple[str, str], ...] = (
    ("Qualifications", "qualifications"),
    ("Type of first registration / date", "type_of_first_registration_date"),
    ("Type of current registration / date", "type_of_current_registration_date"),
    ("Practising Certificate Start Date", "practising_certificate_start_date"),
    ("Practising Certificate End Date", "practising_certificate_end_date"),
    ("Type of Register: Medical Professional", "type_of_register_medical_professional"),
    ("Type of Register Medical Professional", "type_of_register_medical_professional"),
    ("Specialty / Entry date into the Register of Specialists",
     "specialty_entry_date_register_of_specialists"),
    ("Entry date into Register of Family Physicians",
     "entry_date_into_register_of_family_physicians"),
    ("Primary Place of Practice", "primary_place_of_practice"),
    ("Department / Name of Practice Place", "department_name_of_practice_place"),
    ("Address of Place of Practice", "address_of_place_of_practice"),
    ("Tel", "tel"),
    ("Fax", "fax"),
    ("Email", "email"),
)

# Column aliases of the detail work list per role, in priority order.
COLUMN_ALIASES: dict[str, tuple[str, ...]] = {
    "license": ("license", "regNo", "registration_no", "license_no"),
    "name": ("name", "doctor_name", "practitioner_name"),
    "query_letter": ("query_letter", "letter", "search_letter"),
    "hpe": ("hpe", "board", "council"),
}

# Phrases of the register's error page, matched in the lower-cased raw HTML.
ERROR_PHRASES: tuple[str, ...] = (
    "the system encountered an error processing your request",
    "please email us at registry_helpdesk",
)

# The ten lookup fields posted for a detail page: form field name and its column name.
POST_FIELDS: tuple[tuple[str, str], ...] = (
    ("hpe", "post_hpe"),
    ("regNo", "post_regNo"),
    ("psearchParamVO.language", "post_psearchParamVO_language"),
    ("psearchParamVO.searchBy", "post_psearchParamVO_searchBy"),
    ("psearchParamVO.name", "post_psearchParamVO_name"),
    ("psearchParamVO.pracPlaceName", "post_psearchParamVO_pracPlaceName"),
    ("psearchParamVO.rbtnRegister", "post_psearchParamVO_rbtnRegister"),
    ("g-recaptcha-response", "post_g_recaptcha_response"),
    ("psearchParamVO.regNo", "post_psearchParamVO_regNo"),
    ("selectType", "post_selectType"),
)


@dataclass(frozen=True)
class SiteConfig:
    """Values that tie the jobs to one register site."""

    base_url: str = "https://registry.example"
    detail_path: str = "/register/profile/detail.action"
    detail_link_phrase: str = "View more details"
    last_link_text: str = "Last"
    last_page_pattern: str = r"gotoPageDEFAULT\((\d+)\)"
    # A listing item: an upper-case name, then the license in brackets.
    item_pattern: str = r"([A-Z][A-Z\s.'-]+)\s*\((M\d{4,6}[A-Z])\)"
    strict_license: str = r"M\d{4,6}[A-Z]"
    loose_license: str = r"M\d+[A-Z]"
    country_word: str = "Vantoria"
    default_board: str = "MRB"
    ancestor_depth: int = 8
    header_lines: int = 30
    snapshot_lines: int = 250
    full_page_items: int = 10
    listing_attempts: int = 4
    detail_attempts: int = 5
    labels: tuple[tuple[str, str], ...] = DETAIL_LABELS
    # Whole lines that end a label's value without starting a field (such as a page
    # footer). None by default: the last label then runs to the end of the page.
    stop_lines: tuple[str, ...] = ()
    error_phrases: tuple[str, ...] = ERROR_PHRASES
    aliases: dict[str, tuple[str, ...]] = field(default_factory=lambda: dict(COLUMN_ALIASES))

    @property
    def detail_post_url(self) -> str:
        return self.base_url + self.detail_path

    @property
    def rebuilt_link_prefix(self) -> str:
        return self.base_url + self.detail_path + "?regNo="


DEFAULT = SiteConfig()
