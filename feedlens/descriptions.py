"""What each column of the profiled views means, for data dictionaries and saved profiles."""

from __future__ import annotations

_PLACE = {
    "Type": "how precisely {} is resolved: country, state or city (a number code)",
    "FullName": "written name of {}",
    "CountryCode": "country code of {}",
    "ADM1Code": "code of the state or province of {}",
    "Latitude": "latitude of the centre of {}, in degrees",
    "Longitude": "longitude of the centre of {}, in degrees",
    "FeatureID": "gazetteer id of {}",
}
_GEO = {"Type": "Type", "FullName": "FullName", "Lat": "Latitude", "Long": "Longitude"}
_ACTOR = {
    "Code": "full code of {}: country, group, religion and roles in one",
    "Name": "name of {} as the text gives it",
    "CountryCode": "country that {} belongs to",
    "Type1Code": "first role of {}, such as government or media",
    "Type2Code": "second role of {}, if it has one",
    "Type3Code": "third role of {}, if it has one",
}
_ACTORS = {"Actor1": "the actor who does something", "Actor2": "the actor to whom it is done"}
_PLACES = {"Actor1Geo": "the acting side's place", "Actor2Geo": "the receiving side's place",
           "ActionGeo": "the place where the event happened"}

DESCRIPTIONS = {
    "GLOBALEVENTID": "number that identifies the event in all feeds",
    "IsRootEvent": "whether the event stands in the lead of its document, a sign of importance",
    "EventCode": "what happened, as the most detailed action code",
    "EventBaseCode": "what happened, one level up in the action codes",
    "EventRootCode": "what happened, as one of the top action codes",
    "QuadClass": "kind of interaction: cooperation or conflict, in words (1, 3) or in deeds (2, 4)",
    "AvgTone": "mean tone of the documents that first reported the event; below zero is negative",
    "DATEADDED": "time when the event entered the feed (UTC)",
    "SOURCEURL": "address or citation of the first document about the event",
    "EventTimeDate": "time when the mentioned event was first recorded (UTC)",
    "MentionTimeDate": "time when the feed saw this mention (UTC)",
    "MentionType": "collection that the mentioning document comes from; 1 is the web",
    "MentionSourceName": "short name of the outlet that published the mention",
    "MentionIdentifier": "address or citation of the mentioning document",
    "InRawText": "whether the event was found in the text as written, without rewriting it",
    "Confidence": "how sure the extraction of the mention is, in percent",
    "MentionDocTone": "tone of the mentioning document; below zero is negative",
    "GKGRECORDID": "identifies the annotation record: its slot and a number",
    "V21DATE": "time when the document was annotated (UTC)",
    "V2SourceCommonName": "short name of the outlet that published the document",
    "V2DocumentIdentifier": "address or citation of the annotated document",
    "V15Tone_Tone": "tone of the document: positive less negative share of its words",
    "V15Tone_Positive": "share of words with a positive tone, in percent",
    "V15Tone_Negative": "share of words with a negative tone, in percent",
    "V15Tone_Polarity": "share of words with any tone, in percent",
    "V15Tone_ARD": "share of words for activity, in percent",
    "V15Tone_SGRD": "share of pronouns for oneself and one's group, in percent",
    "V15Tone_WordCount": "number of words in the document",
    "V1Themes": "a theme that the document touches",
    "V1Persons": "a person whom the document names",
    "V1Organizations": "an organization that the document names",
    "V1Counts_CountType": "what kind of thing is counted, such as protests or arrests",
    "V1Counts_Count": "the number that the document states",
    "V1Counts_ObjectType": "who or what is counted",
    **{f"{actor}{part}": text.format(who) for actor, who in _ACTORS.items() for part, text in _ACTOR.items()},
    **{f"{geo}_{part}": _PLACE[full].format(where)
       for geo, where in _PLACES.items() for part, full in _GEO.items()},
    **{f"V1Locations_{part}": text.format("a place that the document names") for part, text in _PLACE.items()},
    **{f"V1Counts_Location{part}": text.format("the place of the count") for part, text in _PLACE.items()},
}
