WITH loc AS (
  SELECT transaction_id, from_country AS fc, to_country AS tc FROM wire_payments
)
SELECT transaction_id,
  CASE WHEN fc IS NULL THEN 'Unknown City, Unknown Country'
       ELSE coalesce(places[fc], 'Financial District, ' || coalesce(names[fc], 'Unknown Country')) END AS from_location,
  CASE WHEN tc IS NULL THEN 'Unknown City, Unknown Country'
       ELSE coalesce(places[tc], 'Financial District, ' || coalesce(names[tc], 'Unknown Country')) END AS to_location
FROM loc,
  (SELECT MAP {
    'US': 'New York, United States', 'GB': 'London, United Kingdom', 'DE': 'Frankfurt, Germany',
    'FR': 'Paris, France', 'CA': 'Toronto, Canada', 'AU': 'Sydney, Australia', 'JP': 'Tokyo, Japan',
    'CH': 'Zurich, Switzerland', 'IT': 'Milan, Italy', 'NL': 'Amsterdam, Netherlands', 'ES': 'Madrid, Spain',
    'SG': 'Singapore, Singapore', 'HK': 'Hong Kong, Hong Kong', 'AE': 'Dubai, United Arab Emirates',
    'BR': 'São Paulo, Brazil', 'MX': 'Mexico City, Mexico', 'IN': 'Mumbai, India', 'CN': 'Shanghai, China',
    'ZA': 'Johannesburg, South Africa', 'KR': 'Seoul, South Korea', 'RU': 'Moscow, Russia', 'TR': 'Istanbul, Turkey'
  } AS places, MAP {
    'PT': 'Portugal', 'BE': 'Belgium', 'LU': 'Luxembourg', 'AT': 'Austria', 'FI': 'Finland', 'NO': 'Norway',
    'SE': 'Sweden', 'DK': 'Denmark', 'IE': 'Ireland', 'LT': 'Lithuania', 'LV': 'Latvia', 'EE': 'Estonia',
    'PL': 'Poland', 'CZ': 'Czech Republic', 'HU': 'Hungary', 'SK': 'Slovakia', 'SI': 'Slovenia', 'HR': 'Croatia',
    'BG': 'Bulgaria', 'RO': 'Romania', 'GR': 'Greece', 'CY': 'Cyprus', 'MT': 'Malta', 'NZ': 'New Zealand',
    'KE': 'Kenya', 'NG': 'Nigeria'
  } AS names) m
