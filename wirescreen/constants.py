"""Fixed values that the payment pipeline's results depend on.

Names, descriptions, severities and lookup tables appear verbatim in stored
output (alerts, screening reasons, rendered messages), so they are kept here as
plain data.  Every job takes them as overridable arguments with these defaults.
"""

from __future__ import annotations

# Text stored in place of an IBAN for countries that do not use one.
NO_IBAN = "This country does not use IBAN"

# Countries whose payments the high-risk-country rule flags, with display names.
HIGH_RISK_COUNTRIES = ("AF", "IR", "KP", "MM", "SY", "YE")
HIGH_RISK_COUNTRY_NAMES = {
    "AF": "Afghanistan",
    "IR": "Iran",
    "KP": "North Korea",
    "MM": "Myanmar",
    "SY": "Syria",
    "YE": "Yemen",
}

# Fixed conversion rates to euro by upper-cased currency; any other code converts at 1.
EUR_RATES = {"USD": "0.85", "GBP": "1.15", "CHF": "0.92"}

# Large-value threshold in euro (inclusive).
HIGH_AMOUNT_EUR = "1000000"

# Amounts the suspicious-remittance rule flags, in any currency.
PATTERN_AMOUNTS = (999, 9999, 99999, 999999)

# Off-hours window on the payment's own clock: from 23:00 inclusive to 06:00 exclusive.
OFF_HOURS_START = 23
OFF_HOURS_END = 6

# The four default screening rules in evaluation order: name, severity, description.
RULE_HIGH_RISK_COUNTRY = "HIGH_RISK_COUNTRY_DETECTION"
RULE_HIGH_AMOUNT = "HIGH_AMOUNT_DETECTION"
RULE_PATTERN_AMOUNT = "SUSPICIOUS_REMITTANCE_DETECTION"
RULE_OFF_HOURS = "OFF_HOURS_DETECTION"
DEFAULT_RULE_TEXT = {
    RULE_HIGH_RISK_COUNTRY: (
        "HIGH",
        "Detects transactions to/from high-risk countries (AF, IR, KP, MM, SY, YE)",
    ),
    RULE_HIGH_AMOUNT: (
        "HIGH",
        "Detects transactions with amounts ≥ 1,000,000 (or equivalent) - Large value transfers",
    ),
    RULE_PATTERN_AMOUNT: (
        "MEDIUM",
        "Detects transactions with suspicious pattern amounts (999, 9999, 99999, 999999)",
    ),
    RULE_OFF_HOURS: (
        "LOW",
        "Detects transactions occurring during off-hours (23:00-05:59) - Unusual timing patterns",
    ),
}

# Subject line of a fraud notification digest.
DIGEST_SUBJECT = "FRAUD ALERT - Suspicious Transaction Detected"

# Countries settling in euro when both banks are in one of them.
EUR_SETTLEMENT_COUNTRIES = ("DE", "FR", "IT", "ES", "NL", "BE", "AT", "PT", "IE", "FI", "LU")

# Display location ("city, country") by country code, used in rendered messages.
COUNTRY_CITIES = {
    "US": "New York, United States",
    "GB": "London, United Kingdom",
    "DE": "Frankfurt, Germany",
    "FR": "Paris, France",
    "CA": "Toronto, Canada",
    "AU": "Sydney, Australia",
    "JP": "Tokyo, Japan",
    "CH": "Zurich, Switzerland",
    "IT": "Milan, Italy",
    "NL": "Amsterdam, Netherlands",
    "ES": "Madrid, Spain",
    "SG": "Singapore, Singapore",
    "HK": "Hong Kong, Hong Kong",
    "AE": "Dubai, United Arab Emirates",
    "BR": "São Paulo, Brazil",
    "MX": "Mexico City, Mexico",
    "IN": "Mumbai, India",
    "CN": "Shanghai, China",
    "ZA": "Johannesburg, South Africa",
    "KR": "Seoul, South Korea",
    "RU": "Moscow, Russia",
    "TR": "Istanbul, Turkey",
}

# Country names for codes without a city entry ("Financial District, <name>").
COUNTRY_NAMES = {
    "PT": "Portugal", "BE": "Belgium", "LU": "Luxembourg", "AT": "Austria",
    "FI": "Finland", "NO": "Norway", "SE": "Sweden", "DK": "Denmark",
    "IE": "Ireland", "LT": "Lithuania", "LV": "Latvia", "EE": "Estonia",
    "PL": "Poland", "CZ": "Czech Republic", "HU": "Hungary", "SK": "Slovakia",
    "SI": "Slovenia", "HR": "Croatia", "BG": "Bulgaria", "RO": "Romania",
    "GR": "Greece", "CY": "Cyprus", "MT": "Malta", "NZ": "New Zealand",
    "KE": "Kenya", "NG": "Nigeria",
}

# Intermediary bank by the receiving BIC's country; other countries use the fallback.
# The Italian entry contains a space as published; users may override the table.
INTERMEDIARY_BANKS = {
    "US": "CHASUS33XXX",
    "GB": "BARCGB22XXX",
    "CA": "TDOMCATTTOR",
    "DE": "DEUTDEFFXXX",
    "FR": "BNPAFRPPXXX",
    "JP": "BOTKJPJTXXX",
    "AU": "ANZBAU3MXXX",
    "CH": "UBSWCHZHXXX",
    "IT": "UNCRITMM XXX",
    "NL": "INGBNL2AXXX",
    "ES": "CAIXESBBXXX",
}
INTERMEDIARY_FALLBACK = "DEUTDEFFXXX"

# Street lines used in rendered party addresses.
ADDRESS_LINES = ("Harbour Road 18", "Mill Lane 4", "Station Square 11", "Orchard Way 27", "Bridge Street 63")

# Producer labels and risk scores stored in the ledger.
RISK_SCORES = {"NORMAL": 0.1, "FRAUD": 0.8, "INVALID": 0.0}

# Fraud patterns and message fault kinds used to label back-test data.
FRAUD_PATTERNS = ("HIGH_AMOUNT", "OFF_HOURS", "PATTERN_AMOUNT", "HIGH_RISK_COUNTRY")
FRAUD_PATTERN_FALLBACK = "RANDOM_PATTERN"
FAULT_KINDS = (
    "MISSING_MANDATORY_FIELDS", "INVALID_BIC_FORMAT", "INVALID_DATE_FORMAT",
    "INVALID_AMOUNT_FORMAT", "MISSING_HEADER_BLOCKS", "INVALID_FIELD_STRUCTURE",
    "TRUNCATED_MESSAGES", "INVALID_CHARACTERS",
)
FAULT_FALLBACK = "CORRUPTED_MT103"
