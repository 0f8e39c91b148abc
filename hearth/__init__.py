"""hearth: housing-affordability analytics on Spark.

Builds a ZIP-by-month housing panel from raw value, rent, income, crime,
mortgage, unemployment, census, health-facility, air-quality and property-tax
tables; cleans and rolls it up to metro by year; trains and compares
home-value models; and recommends an affordable metro to every household
scenario.  Every step is a DataFrame job: no data passes through the driver.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
