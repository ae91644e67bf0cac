"""Identity-provider system log events flattened into the log table.

Debug data is an open-ended object whose keys differ only in case
(``appName`` and ``appname``), so it is read as a key-value map rather than a
struct; each catalogued key becomes one column.  Two keys carry credentials
and are blanked unless explicitly kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bulwark.functions.columns import parse_utc
from bulwark.sources.pages import page_records

# Debug-data keys that become columns, in table order.
DEBUG_KEYS = (
    "accessRequestApprovalSequenceId", "accessRequestId", "accessRequestMatchedConditionId",
    "accessRequestSubject", "accessScopeId", "accessScopeType", "anonymizerStatus",
    "appContextName", "appEventIsPersonal", "appName", "appUserId", "appUsername", "appname",
    "audience", "authCode", "authMethodFifthEnrollment", "authMethodFifthType",
    "authMethodFifthVerificationTime", "authMethodFirstEnrollment", "authMethodFirstType",
    "authMethodFirstVerificationTime", "authMethodFourthEnrollment", "authMethodFourthType",
    "authMethodFourthVerificationTime", "authMethodSecondEnrollment", "authMethodSecondType",
    "authMethodSecondVerificationTime", "authMethodThirdEnrollment", "authMethodThirdType",
    "authMethodThirdVerificationTime", "authTime", "authenticationClassRef",
    "authenticatorMethodChallengeTime", "authnRequestId", "behaviors", "canceledAt", "category",
    "causes", "challengeAuthenticatorsList", "changedAttributes", "changedDeviceSignals",
    "clientAuthType", "clientSecret", "deviceCategory", "deviceFingerprint", "devicePlatform",
    "dtHash", "emailProvider", "emailRequestId", "endedSessionId", "errorMessage", "expiryTime",
    "externalSessionId", "factor", "factorIntent", "fedBrokerMode", "grantAction", "grantId",
    "grantSource", "grantType", "grantedScopes", "idpType", "initiationType", "issuedAt",
    "issuer", "jti", "keyTypeUsedForAuthentication", "lastResolvedAt", "logOnlySecurityData",
    "loginResult", "message", "newIpAddress", "o365Immutableid", "oktaUserAgentExtended",
    "oktaUsername", "operationRateLimitScopeType", "operationRateLimitSecondsToReset",
    "operationRateLimitSubtype", "operationRateLimitThreshold", "operationRateLimitTimeSpan",
    "operationRateLimitTimeUnit", "operationRateLimitType", "origin", "permalinkId",
    "pluginVersion", "previousIpAddress", "principalEntitlementsChangesUrl", "privilegeGranted",
    "proxyType", "pushOnlyResponseType", "pushWithNumberChallengeResponseType", "redirectUri",
    "requestId", "requestUri", "requestedForId", "requestedResourceId", "requestedResourceType",
    "requestedScopes", "requesterId", "responseMode", "responseTime", "responseType", "risk",
    "riskSettingsRequestSubmissionType", "ruleConflictDetails", "scriptName", "signOnMode",
    "source", "state", "subject", "successfulDeactivations", "successfulDeletions",
    "successfulSuspensions", "targetEventHookIds", "threatSuspected", "traceId", "tunnels", "url",
    "userId", "usercomment",
)

# Column names that do not follow the lower-cased key.
DEBUG_COLUMN_EXCEPTIONS = {"appname": "appname2",
                           "operationRateLimitSecondsToReset": "operationratelimitsecondsreset"}

SECRET_KEYS = ("authCode", "clientSecret")

# (column, JSON path, type) of the event's top-level, actor, client, outcome,
# target and transaction fields.
EVENT_FIELDS = (
    ("uuid", "$.uuid", "string"), ("eventtype", "$.eventType", "string"),
    ("version", "$.version", "string"), ("severity", "$.severity", "string"),
    ("legacyeventtype", "$.legacyEventType", "string"),
    ("displaymessage", "$.displayMessage", "string"),
    ("actor_id", "$.actor.id", "string"), ("actor_type", "$.actor.type", "string"),
    ("actor_alternateid", "$.actor.alternateId", "string"),
    ("actor_displayname", "$.actor.displayName", "string"),
    ("client_useragent_rawuseragent", "$.client.userAgent.rawUserAgent", "string"),
    ("client_useragent_os", "$.client.userAgent.os", "string"),
    ("client_useragent_browser", "$.client.userAgent.browser", "string"),
    ("client_zone", "$.client.zone", "string"), ("client_device", "$.client.device", "string"),
    ("client_id", "$.client.id", "string"), ("client_ipaddress", "$.client.ipAddress", "string"),
    ("client_geographicalcontext_city", "$.client.geographicalContext.city", "string"),
    ("client_geographicalcontext_state", "$.client.geographicalContext.state", "string"),
    ("client_geographicalcontext_country", "$.client.geographicalContext.country", "string"),
    ("client_geographicalcontext_postalcode", "$.client.geographicalContext.postalCode", "string"),
    ("client_geographicalcontext_geolocation_lat",
     "$.client.geographicalContext.geolocation.lat", "double"),
    ("client_geographicalcontext_geolocation_lon",
     "$.client.geographicalContext.geolocation.lon", "double"),
    ("outcome_result", "$.outcome.result", "string"),
    ("outcome_reason", "$.outcome.reason", "string"),
    ("target_id", "$.target[0].id", "string"), ("target_type", "$.target[0].type", "string"),
    ("target_alternateid", "$.target[0].alternateId", "string"),
    ("target_displayname", "$.target[0].displayName", "string"),
    ("transaction_type", "$.transaction.type", "string"),
    ("transaction_id", "$.transaction.id", "string"),
)

CONTEXT_FIELDS = (
    ("authenticationcontext_authenticationprovider",
     "$.authenticationContext.authenticationProvider"),
    ("authenticationcontext_authenticationstep", "$.authenticationContext.authenticationStep"),
    ("authenticationcontext_credentialprovider", "$.authenticationContext.credentialProvider"),
    ("authenticationcontext_credentialtype", "$.authenticationContext.credentialType"),
    ("authenticationcontext_issuer", "$.authenticationContext.issuer"),
    ("authenticationcontext_externalSessionId", "$.authenticationContext.externalSessionId"),
    ("securitycontext_aswellknown", "$.securityContext.asWellKnown"),
    ("securitycontext_asos", "$.securityContext.asOrg"),
    ("securitycontext_asisp", "$.securityContext.asIsp"),
    ("securitycontext_domain", "$.securityContext.domain"),
    ("securitycontext_isthreat", "$.securityContext.isThreat"),
    ("securitycontext_istunnelinganonymizer", "$.securityContext.isTunnelingAnonymizer"),
    ("securitycontext_istorexitnode", "$.securityContext.isTorExitNode"),
)


def debug_column(key: str) -> str:
    return "debugcontext_debugdata_" + DEBUG_COLUMN_EXCEPTIONS.get(key, key.lower())


def log_columns() -> list[str]:
    return (["uuid", "published", *[c for c, _, _ in EVENT_FIELDS[1:]], "transaction_detail"]
            + [debug_column(k) for k in DEBUG_KEYS] + [c for c, _ in CONTEXT_FIELDS])


def ingest_okta_logs(pages: DataFrame, keep_secrets: bool = False, hours: int = 26) -> DataFrame:
    """One row per log event of landed ``okta_logs`` pages, with the full column set.

    Of every upload only the events of the last ``hours`` hours before it count, since
    daily runs overlap; events without a readable time stay.  An event sent twice
    within an upload counts once.
    """
    rec = F.col("rec")
    r = page_records(pages, ["okta_logs"], distinct_pages=False)
    published = parse_utc(F.try_variant_get(rec, "$.published", "string"), whole_seconds=False)
    recent = published >= F.col("upload_timestamp") - F.make_dt_interval(hours=F.lit(hours))
    r = (r.where(F.coalesce(recent, F.lit(True))).withColumn("_record", F.md5(F.to_json(rec)))
         .dropDuplicates(["tenancy", "upload_timestamp", "_record"]))

    def get(path: str, type_: str = "string") -> Column:
        return F.try_variant_get(rec, path, type_)

    debug = F.try_variant_get(rec, "$.debugContext.debugData", "map<string,string>")
    detail = F.try_variant_get(rec, "$.transaction.detail", "variant")
    cols = [get("$.uuid").alias("uuid"),
            parse_utc(get("$.published"), whole_seconds=False).alias("published")]
    cols += [get(path, type_).alias(name) for name, path, type_ in EVENT_FIELDS[1:]]
    cols.append(F.when(detail.isNull() | F.is_variant_null(detail), F.lit(None).cast("string"))
                .otherwise(F.to_json(detail)).alias("transaction_detail"))
    for key in DEBUG_KEYS:
        value = F.try_element_at(debug, F.lit(key))
        if key in SECRET_KEYS and not keep_secrets:
            value = F.lit(None).cast("string")
        cols.append(value.alias(debug_column(key)))
    cols += [get(path).alias(name) for name, path in CONTEXT_FIELDS]
    return r.select("tenancy", "upload_timestamp", *cols)


EARTH_KM = 6371.0


def impossible_travel(logs: DataFrame, top_speed: float = 900.0) -> DataFrame:
    """Events of an account too far from its preceding event to be reached at ``top_speed`` km/h.

    ``logs`` are rows of ``ingest_okta_logs``.  Only successful events with an id, an account, a
    time and both coordinates count; one that came with several uploads counts as
    in the latest.  Distances are great circles.
    """
    lat, lon = (f"client_geographicalcontext_geolocation_{c}" for c in ("lat", "lon"))
    needed = ("uuid", "actor_id", "published", lat, lon)
    events = (logs.where("outcome_result = 'SUCCESS'").dropna(subset=list(needed)).groupBy("tenancy", "uuid")
              .agg(F.max(F.struct("upload_timestamp", "actor_id", F.col("actor_alternateid").alias("login"), "published",
                                  F.radians(lat).alias("lat"), F.radians(lon).alias("lon"))).alias("event"))
              .select("tenancy", "uuid", "event.*"))
    in_order = Window.partitionBy("tenancy", "actor_id").orderBy("published", "uuid")
    steps = (events.withColumn("before", F.lag(F.struct("uuid", "published", "lat", "lon")).over(in_order))
             .where("before is not null"))
    half = lambda c: F.pow(F.sin((F.col(c) - F.col(f"before.{c}")) / 2), 2)
    chord = half("lat") + F.cos("lat") * F.cos("before.lat") * half("lon")
    micros = lambda c: F.unix_micros(F.col(c).cast("timestamp"))
    return steps.select(
        "tenancy", "uuid", "actor_id", "login", "published", F.col("before.uuid").alias("previous_uuid"),
        F.col("before.published").alias("previous_published"),
        (2 * EARTH_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))).alias("distance_km"),
        ((micros("published") - micros("before.published")) / 3.6e9).alias("hours"),
    ).where(F.col("distance_km") > top_speed * F.col("hours"))
