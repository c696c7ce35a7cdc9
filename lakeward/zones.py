"""Names of the lake's zones and the conventions its jobs share."""

# Bucket that holds the raw zone; the curate job reads it at every depth.
RAW_BUCKET = "lake-raw-zone-q7x2"
# Bucket where partners drop their semicolon-separated feed.
PARTNER_BUCKET = "partner-drop-zone-q7x2"
# Folder of the partner feed; files under it use ';' as the separator.
PARTNER_PREFIX = "partner_feed/"

# The eight customer columns, lower-case, in the order every job writes them.
CUSTOMER_COLUMNS = (
    "customerid",
    "firstname",
    "lastname",
    "email",
    "phone",
    "country",
    "datejoined",
    "isactive",
)

# The ten standard country names, and the extra spelling accepted for USA.
STANDARD_COUNTRIES = (
    "USA",
    "Canada",
    "UK",
    "Australia",
    "Germany",
    "France",
    "Mexico",
    "India",
    "Brazil",
    "Japan",
)
COUNTRY_ALIASES = {"united states": "USA"}

# Schedules of the incremental jobs, as hours after midnight UTC.
CURATE_RUN_HOUR = 1
CRAWL_RUN_HOUR = 2
