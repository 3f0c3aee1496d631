"""Country values in the spellings that suppliers use."""

from __future__ import annotations

from procurelake.functions.countries import resolve_country_code

EXPECTED = {
    "AND": "AD", "st": "ST", " de ": "DE", "DEU": "DE", "Germany": "DE",
    "Antigua and Barbuda": "AG", "Bahamas (the)": "BS", "Bosnia and Herzegovina": "BA",
    "Cabo Verde": "CV", "Congo (the Democratic Republic of the)": "CD", "Congo (the)": "CG",
    "Côte d'Ivoire": "CI", "Hong Kong": "HK", "Isle of Man": "IM", "Macao": "MO",
    "Saint Barthélemy": "BL", "Saint Kitts and Nevis": "KN", "Saint Lucia": "LC",
    "Saint Pierre and Miquelon": "PM", "Saint Vincent and the Grenadines": "VC",
    "Sao Tome and Principe": "ST", "Svalbard and Jan Mayen": "SJ", "Timor-Leste": "TL",
    "Trinidad and Tobago": "TT", "Turks and Caicos Islands (the)": "TC", "Türkiye": "TR", "TURKEY": "TR",
    "United Arab Emirates (the)": "AE", "Wallis and Futuna": "WF", "Western Sahara": "EH", "Åland Islands": "AX",
    "Cocos (Keeling) Islands (the)": "CC", "French Southern Territories (the)": "TF", "Guinea-Bissau": "GW",
    "Atlantis": None, "the": None, "": None,
}


def test_codes_and_names_resolve(spark):
    values = spark.createDataFrame([(v,) for v in [*EXPECTED, None]], "country string")
    found = {r.country: r.resolved_code for r in resolve_country_code(values, "country").collect()}
    assert found == {**EXPECTED, None: None}
