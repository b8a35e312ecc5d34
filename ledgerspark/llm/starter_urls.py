"""A small seed dataset of labelled URLs for corpora that have no labels of their own.

The URLs are synthetic, use reserved domains, and illustrate the typical vocabulary of blocked and allowed URLs by
topic. Both classes use the same host and path patterns, so only the vocabulary distinguishes them. A model trained on
them will generalize poorly beyond that vocabulary, so they should be replaced with real labels.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

BLOCKED_URLS = {
    "gambling": """
        best-casino-bonus.example.com/free-spins  www.luckyslots777.example.net/en/play  jackpot-city.example.org/412
        m.online-casinos.example.net/de/bonus.html  pokerwin24.example/  bet-now.example.com/sports-betting/odds
        blog.roulette-casino.example.org/2021/win-big  topbets.test/slots/jackpot  casinoenligne.example.com/fr/88/
        www.slots-jackpot.example.com/  poker-bonus.example.net/en/56  live-betting-casino.test/
    """,
    "pharmacy": """
        buy-pills-online.example.com/order  www.cheapviagra.example.net/en/73  no-prescription-meds.example.org/cialis
        dietpills4u.example/lose-weight-fast.html  m.rx-discount.example.com/buy-cheap-pills  pillen-rezeptfrei.test/de/
        steroids-shop.example.net/buy  cheap-meds24.example.org/es/viagra  blog.miraclepills.example.com/905/
        www.viagra-cialis.example.org/  discount-meds.example.net/en/14  no-prescription-pills.test/
    """,
    "adult": """
        xxx-videos.example.com/watch/5531  www.freeporn.example.net/  hot-camgirls.example.org/en/live-sex
        escort-girls.example/city/12  m.adult-dating.example.com/sexy-singles  pornotube.test/de/xxx.html
        sexcams24.example.net/free  nude-pics.example.org/gallery/xxx/640  blog.hardcore-porn.example.com/fr/31/
        www.sexy-escorts.example.com/  adult-xxx-tube.example.org/en/72  nude-camgirls.test/
    """,
    "piracy": """
        warez-download.example.com/keygen  www.free-torrents.example.net/en/movies  crack-serial.example.org/full-crack
        watch-free-movies.example/hd/2207  keygens4all.test/download-free.html  m.torrentbay.example.com/es/519
        nulled-scripts.example.net/warez  free-cracked-games.example.org/  blog.serialz-crack.example.com/torrent/77/
        www.warez-keygen.example.org/  movie-torrents.example.com/en/95  cracked-downloads.test/
    """,
    "scams": """
        claim-your-prize.example.com/winner  www.free-giftcards.example.net/claim-now  make-money-fast.example.org/en/64
        secure-login-verify.example/account/confirm.php  payday-loans-now.test/cash-fast  m.bitcoin-doubler.example.com/
        cheap-replica-watches.example.net/de/350.html  verify-account-update.example.org/login.php  win-free-cash.test/1
        www.free-prize-claim.example.org/  fast-cash-loans.example.com/en/37  login-verify-now.test/
    """,
    "link spam": """
        buy-backlinks.example.com/cheap-seo  www.linkfarm.example.net/links/808  adserver7.example.org/click.php
        clickbait-traffic.example/en/you-wont-believe  spam-links.test/out/redirect  m.popup-ads.example.com/track/click
        auto-content-farm.example.net/fr/266  bulk-spam-mailer.example.org/  blog.buy-followers.example.com/cheap/19/
        www.seo-backlinks.example.net/  click-traffic-ads.example.org/en/60  buy-bulk-followers.test/
    """,
}

ALLOWED_URLS = {
    "news": """
        www.harbour-times.example.com/2023/05/council-vote  dailyledger.example.net/en/world/4417  gazette.example.org/
        m.stadtanzeiger.example.com/de/politik/930.html  lejournal.example.net/fr/economie/58/  diario.example.org/es/7
        blog.newsroom.example/free-press-report  weather.test/forecast/north  herald.example.com/sports/cup-final
        radio5.example.net/programmes/late-edition  www.thevalleypost.example.org/opinion/letters  wire.example/en/203
        morning-courier.example.com/  city-news24.example.net/en/66  m.evening-star.example.org/  bulletin.test/418
        www.local-voice.example.net/  blog.north-coast-news.example.com/7/  tagblatt.test/  the-weekly-digest.example/
        sunday-observer.example.org/fr/254  world-report.example.com/online/931  noticias-hoy.test/es/
        www.island-chronicle.example.com/  town-crier.example.net/en/23  late-night-radio.test/
    """,
    "science": """
        physics.example.org/papers/2019/neutrino-mass  www.openjournal.example.com/article/10.5555/3381  lab.test/people
        genome-atlas.example.net/en/browse  blog.fieldnotes.example.org/alpine-lichens  m.sternwarte.example.com/de/126
        algebra-notes.example/linear-algebra.html  ocean.example.net/data/download  recherche.example.org/fr/694/
        www.climate-archive.example.com/series/47  chemistry.example.net/es/tabla  museum.example.org/fossils
        night-sky.example.net/  www.bird-survey.example.com/en/38  m.open-data.example.org/  geology.test/
        blog.soil-science.example.net/712/  marine-station.example/  plant-names.example.org/de/90.html  quarks.test/5
        polar-institute.example.com/  number-theory.example.net/notes  fossil-record.test/en/
        www.volcano-watch.example.org/  rain-gauges.example.net/en/48  deep-sea-life.test/
    """,
    "health": """
        www.cityclinic.example.com/patients/appointments  health.example.org/en/vaccines  nursing.example.net/guides/315
        m.apotheke-am-markt.example.com/de/notdienst  sante.example.org/fr/sommeil.html  hospital.test/wards/maternity
        blog.runningwell.example.net/knee-pain/  medicines.example.org/leaflets/ibuprofen  salud.example/es/862
        dentist.example.com/  www.firstaid.example.net/courses  nutrition.example.org/en/551/
        family-doctors.example.net/  www.blood-donors.example.org/en/27  m.heart-foundation.example.com/  physio.test/
        blog.sleep-better.example.com/336/  eye-care.example/  hausarzt-praxis.example.net/de/  midwives.test/84
        mental-health.example.org/help  care-at-home.example.com/fr/609  allergy-advice.test/pollen.html
    """,
    "software": """
        docs.example.org/en/stable/install.html  www.codeforge.example.com/issues/2750  forum.example.net/t/build-fails
        blog.kernelnotes.example.com/2020/11/scheduling/  wiki.example.org/wiki/Free_software  packages.test/download
        m.devhub.example.net/questions/99  api.example.com/v2/reference  entwickler.example.org/de/483
        git.example/tools/parser/tree/main  www.learnsql.example.net/es/joins  help.example.com/account/settings
        open-source.example.org/  www.build-tools.example.net/en/45  m.code-review.example.com/  compiler.test/
        blog.type-systems.example.org/128/  text-editor.example/  web-standards.example.net/drafts  regex.test/96
        linux-users.example.com/  status-page.example.org/de/570.html  photo-viewer.test/manual
        www.query-planner.example.com/  home-server.example.org/en/11  font-editor-wiki.test/
    """,
    "public life": """
        www.rivertown.example.org/council/minutes  library.example.net/catalogue/7712  school.example.com/en/term-dates
        university.example.org/admissions/fees  m.mairie.example.net/fr/demarches/140  tax.test/forms/income.pdf
        blog.foodbank.example.org/volunteer  gemeinde.example.com/de/aktuelles/29.html  courts.example/rulings/2018/605
        transit.example.net/timetables/  www.ayuntamiento.example.com/es/371/  history-society.example.org/
        town-hall.example.com/  www.fire-brigade.example.net/en/52  m.public-records.example.org/  parish.test/
        blog.youth-centre.example.net/874/  water-board.example/  evening-classes.example.com/online  census.test/13
        job-centre.example.org/es/223  night-shelter.example.net/  recycling-centre.test/hours
    """,
    "home and leisure": """
        www.slowkitchen.example.com/recipes/lentil-soup  garden.example.net/en/roses  hillfarm.example.org/shop/cheese
        blog.twowheels.example.net/2022/coast-tour  m.wanderwege.example.org/de/758  theatre.example.com/tickets/buy
        chessclub.test/results/winners  poetry.example/fr/automne.html  www.booknook.example.net/reviews/993/
        viajes.example.com/es/andalucia  music.example.org/live/quartet  annsblog.example.net/knitting/16
        corner-bakery.example.org/  www.best-walks.example.com/en/81  m.rowing-club.example.net/  pottery.test/
        blog.home-brewing.example.org/467/  film-society.example/  board-games.example.com/top/10  choir.test/62
        lake-hotel.example.net/de/395.html  wood-and-wool.example.com/  city-zoo.test/animals
        www.jazz-evenings.example.org/  model-trains.example.net/en/79  old-maps-club.test/
    """,
}


def load_starter_labels(spark: SparkSession) -> DataFrame:
    """Return the starter labels as a DataFrame with ``url``, ``blocked`` and ``topic`` columns."""
    rows = [
        {
            "url": f"https://{url}",
            "blocked": urls_by_topic is BLOCKED_URLS,
            "topic": topic,
        }
        for urls_by_topic in (BLOCKED_URLS, ALLOWED_URLS)
        for topic, urls in urls_by_topic.items()
        for url in urls.split()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))
