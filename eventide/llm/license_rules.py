"""Signature rules for licence texts.

A rule is ``priority | label | first two words | pattern for what follows``;
a name written as one word, such as ``gplv3``, is a keyword by itself.  What
follows may be missing where its pattern starts with ``( ``.
Texts are matched as lower-case words joined by single spaces, so versions
read ``2 0`` and punctuation never matters.  Rules of a higher priority hide
the weaker ones that they contain.  The keyword must be present before the
pattern is tried.
"""

# 3: a licence named with its version or exact notice; 2: a licence named;
# 1: wording that licences share.
SIGNATURES = r"""
3 | apache-2.0 | apache license | version 2( 0)?
3 | apache-1.1 | apache license | version 1 1
3 | apache-1.1 | apache software | license version 1 1
2 | apache | apache license |
2 | apache | apache software | (foundation )?license
3 | apache-2.0 | apache 2 | 0( license)?
3 | mit | mit license |
2 | mit | mit licensed |
3 | mit | permission is | hereby granted free of charge to any person obtaining a copy of this software
3 | mit-0 | no attribution | license
3 | x11 | x11 license |
3 | isc | isc license |
3 | isc | permission to | use copy modify and or distribute this software for any purpose
3 | bsd-2-clause | bsd 2 | clause
3 | bsd-3-clause | bsd 3 | clause
3 | bsd-4-clause | bsd 4 | clause
3 | bsd-2-clause | simplified bsd | license
3 | bsd-3-clause | new bsd | license
3 | bsd-3-clause | modified bsd | license
3 | bsd-4-clause | original bsd | license
2 | bsd | bsd license |
2 | bsd | bsd style | license
3 | bsd-3-clause | neither the | name of .{1,80}may be used to endorse or promote
3 | bsd-2-clause | redistribution and | use in source and binary forms( with or without modification)?
3 | gpl-2.0 | gnu general | public license version 2
3 | gpl-3.0 | gnu general | public license version 3
3 | gpl-2.0 | gnu general | public license v2
3 | gpl-3.0 | gnu general | public license v3
2 | gpl | gnu general | public license
3 | gpl-2.0 | general public | license version 2
3 | gpl-3.0 | general public | license version 3
2 | gpl | gnu gpl |
3 | gpl-2.0 | gnu gpl | (v|version )2
3 | gpl-3.0 | gnu gpl | (v|version )3
3 | gpl-2.0 | gpl 2 | 0( only| or later)?
3 | gpl-3.0 | gpl 3 | 0( only| or later)?
3 | gpl-2.0 | gpl v2 |
3 | gpl-3.0 | gpl v3 |
3 | gpl-2.0 | gpl version | 2
3 | gpl-3.0 | gpl version | 3
3 | lgpl-2.1 | gnu lesser | general public license version 2 1
3 | lgpl-3.0 | gnu lesser | general public license version 3
2 | lgpl | gnu lesser | general public license
2 | lgpl | lesser general | public license
3 | lgpl-2.0 | gnu library | general public license
2 | lgpl | library general | public license
3 | lgpl-2.1 | lgpl 2 | 1
3 | lgpl-3.0 | lgpl 3 | 0
3 | lgpl-2.1 | lgpl v2 | 1
3 | lgpl-2.0 | lgpl v2 |
3 | lgpl-3.0 | lgpl v3 |
3 | agpl-3.0 | gnu affero | general public license( version 3)?
2 | agpl | affero general | public license
3 | agpl-3.0 | agpl 3 | 0
3 | agpl-3.0 | agpl v3 |
3 | gfdl-1.3 | gnu free | documentation license version 1 3
2 | gfdl | gnu free | documentation license
2 | gfdl | free documentation | license
3 | mpl-2.0 | mozilla public | license (version |v )?2 0
3 | mpl-1.1 | mozilla public | license (version |v )?1 1
2 | mpl | mozilla public | license
3 | mpl-2.0 | mpl 2 | 0
3 | epl-2.0 | eclipse public | license (version |v )?2 0
3 | epl-1.0 | eclipse public | license (version |v )?1 0
2 | epl | eclipse public | license
3 | epl-2.0 | epl 2 | 0
3 | edl-1.0 | eclipse distribution | license
3 | cddl-1.0 | common development | and distribution license
3 | cpl-1.0 | common public | license( version 1 0)?
3 | cpal-1.0 | common public | attribution license
3 | ipl-1.0 | ibm public | license
3 | eupl-1.2 | european union | public licen[cs]e( v)? ?1 2
2 | eupl | european union | public licen[cs]e
3 | ms-pl | microsoft public | license
3 | ms-rl | microsoft reciprocal | license
3 | artistic-2.0 | artistic license | (version )?2 0
2 | artistic | artistic license |
3 | bsl-1.0 | boost software | license
3 | busl-1.1 | business source | license
3 | sspl-1.0 | server side | public license
3 | elastic-2.0 | elastic license | (version )?2 0
2 | elastic | elastic license |
3 | zlib | zlib license |
3 | zlib | zlib libpng | license
3 | zlib | this software | is provided as is without any express or implied warranty in no event
3 | wtfpl | the fuck | you want to( public license)?
3 | unlicense | the unlicense |
3 | unlicense | and unencumbered | software released into the public domain
3 | psf-2.0 | python software | foundation license
3 | php-3.01 | php license | version 3 01
2 | php | php license |
3 | ruby | ruby license |
3 | openssl | openssl license |
3 | curl | curl license |
3 | postgresql | postgresql license |
3 | ncsa | university of | illinois( ncsa)? open source license
3 | ecl-2.0 | educational community | license
3 | osl-3.0 | open software | license( version 3 0)?
3 | afl-3.0 | academic free | license
3 | ofl-1.1 | sil open | font license
2 | ofl | open font | license
3 | vim | vim license |
3 | w3c | w3c software | (notice and )?license
3 | jpl | jython license |
3 | unicode-3.0 | unicode license |
3 | upl-1.0 | universal permissive | license
3 | qpl-1.0 | q public | license
3 | sissl | sun industry | standards source license
3 | sleepycat | sleepycat license |
3 | ftl | freetype project | license
3 | ijg | independent jpeg | group
3 | odbl-1.0 | open database | license
3 | odc-by-1.0 | open data | commons attribution license
3 | pddl-1.0 | public domain | dedication and license
2 | public-domain | public domain |
3 | ogl-3.0 | open government | licen[cs]e
3 | cc0-1.0 | cc0 1 | 0( universal)?
3 | cc0-1.0 | cc0 license |
3 | cc0-1.0 | creative commons | (zero|cc0|public domain dedication)
3 | cc-by-nc-nd | creative commons | attribution non ?commercial no ?deriv(ative)?s
3 | cc-by-nc-sa | creative commons | attribution non ?commercial share ?alike
3 | cc-by-nc | creative commons | attribution non ?commercial
3 | cc-by-nd | creative commons | attribution no ?deriv(ative)?s
3 | cc-by-sa | creative commons | attribution share ?alike
3 | cc-by | creative commons | attribution( [1-4] [05])?
2 | creative-commons | creative commons | licen[cs]e
3 | cc-by-nc-nd | cc by | nc nd( [1-4] [05])?
3 | cc-by-nc-sa | cc by | nc sa( [1-4] [05])?
3 | cc-by-nc | cc by | nc( [1-4] [05])?
3 | cc-by-nd | cc by | nd( [1-4] [05])?
3 | cc-by-sa | cc by | sa( [1-4] [05])?
3 | openrail | openrail license |
3 | openrail | responsible ai | license
3 | llama | llama community | license
3 | proprietary | all rights | reserved (no part|do not copy|unauthori[sz]ed)
3 | proprietary | proprietary and | confidential
3 | proprietary | unauthorized copying | of this file
3 | proprietary | end user | license agreement
2 | commercial | commercial license |
2 | non-commercial | non commercial | use only
2 | non-commercial | noncommercial use | only
2 | no-derivatives | no derivative | works
2 | permission | with permission | of the (author|owner|publisher)s?
2 | permission | written permission | of the (author|owner|publisher|copyright holder)s?
1 | license-notice | licensed under |
1 | license-notice | released under | the .{1,40}licen[cs]e
1 | license-notice | distributed under | the .{1,40}licen[cs]e
1 | license-notice | available under | the .{1,40}licen[cs]e
1 | license-notice | terms of | (the|this) .{0,40}licen[cs]e
1 | license-notice | the license | for the specific language
1 | license-notice | see license |
1 | license-notice | license agreement |
1 | warranty | without warranty | of any kind
1 | warranty | without warranties | or conditions of any kind
1 | warranty | provided as | is without warranty
1 | copyright | copyright c | (19|20)[0-9]{2}
1 | copyright | copyright notice |
1 | copyright | copyright holder |
1 | copyright | copyright owner |
3 | apache-2.0 | apache license | (version |v ?)?2( 0)?
3 | apache-2.0 | apache2 | (0 )?licen[cs]e
3 | apache-2.0 | apachev2 | ( 0)?( licen[cs]e)?
3 | apache-2.0 | apache v2 | ( 0)?( licen[cs]e)?
3 | apache-2.0 | apache version | 2( 0)? licen[cs]e
3 | apache-2.0 | apache software | licen[cs]e (version |v ?)?2( 0)?
3 | apache-2.0 | asl 2 | 0
3 | apache-2.0 | aslv2 | ( 0)?
3 | apache-1.0 | apache license | (version |v ?)?1 0
3 | apache-1.1 | apache license | v ?1 1
2 | apache | apache public | licen[cs]e
3 | mit | expat license |
3 | mit | mit expat | ( licen[cs]e)?
3 | mit | mit x11 | licen[cs]e
3 | mit | mit open | source licen[cs]e
3 | mit | mit licence |
3 | mit | permission notice | shall be included in all copies or substantial portions of the software
2 | mit | mit style | licen[cs]e
2 | mit | mit like | licen[cs]e
3 | mit-0 | mit no | attribution( licen[cs]e)?
3 | mit-0 | mit zero | ( licen[cs]e)?
3 | x11 | x11 licence |
3 | x11 | x consortium | licen[cs]e
3 | isc | isc licence |
3 | isc | isc licensed |
3 | isc | internet systems | consortium licen[cs]e
3 | isc | internet software | consortium licen[cs]e
3 | 0bsd | 0bsd | ( licen[cs]e)?
3 | 0bsd | bsd zero | clause( licen[cs]e)?
3 | 0bsd | zero clause | bsd( licen[cs]e)?
3 | 0bsd | bsd 0 | clause( licen[cs]e)?
3 | bsd-1-clause | bsd 1 | clause( licen[cs]e)?
3 | bsd-2-clause | 2 clause | (free)?bsd( licen[cs]e)?
3 | bsd-2-clause | two clause | (free)?bsd( licen[cs]e)?
3 | bsd-2-clause | bsd two | clause( licen[cs]e)?
3 | bsd-2-clause | bsd2 | ( clause)?( licen[cs]e)?
3 | bsd-2-clause | freebsd license |
3 | bsd-2-clause-patent | bsd 2 | clause (plus )?patent( licen[cs]e)?
3 | bsd-3-clause | 3 clause | bsd( licen[cs]e)?
3 | bsd-3-clause | three clause | bsd( licen[cs]e)?
3 | bsd-3-clause | bsd three | clause( licen[cs]e)?
3 | bsd-3-clause | bsd3 | ( clause)?( licen[cs]e)?
3 | bsd-3-clause | revised bsd | licen[cs]e
3 | bsd-3-clause-clear | clear bsd | licen[cs]e
3 | bsd-3-clause-clear | bsd 3 | clause clear( licen[cs]e)?
3 | bsd-4-clause | 4 clause | bsd( licen[cs]e)?
3 | bsd-4-clause | four clause | bsd( licen[cs]e)?
3 | bsd-4-clause | old bsd | licen[cs]e
3 | bsd-4-clause | advertising materials | mentioning features or use of this software must display
2 | bsd | bsd licence |
2 | bsd | bsd licensed |
2 | bsd | bsd like | licen[cs]e
2 | bsd | berkeley software | distribution licen[cs]e
3 | gpl-1.0 | gplv1 | ( 0)?( only| or later)?
3 | gpl-2.0 | gplv2 | ( 0)?( only| or later| or any later version)?
3 | gpl-3.0 | gplv3 | ( 0)?( only| or later| or any later version)?
3 | gpl-2.0 | gpl2 | ( 0)?( only| or later| or any later version)?
3 | gpl-3.0 | gpl3 | ( 0)?( only| or later| or any later version)?
3 | gpl-1.0 | gnu general | public licen[cs]e (version |v ?)1
3 | gpl-2.0 | gnu general | public licen[cs]e (as published by the free software foundation )?(either )?(version |v ?)?2( 0)?( only| or later)?
3 | gpl-3.0 | gnu general | public licen[cs]e (as published by the free software foundation )?(either )?(version |v ?)?3( 0)?( only| or later)?
2 | gpl | gnu general | public licence
2 | gpl | gnu public | licen[cs]e
3 | gpl-2.0 | gnu public | licen[cs]e (version |v ?)?2( 0)?
3 | gpl-3.0 | gnu public | licen[cs]e (version |v ?)?3( 0)?
2 | gpl | gpl license |
2 | gpl | gpl licence |
2 | gpl | gpl licensed |
2 | gpl | gpl compatible | licen[cs]e
3 | gpl-2.0 | gpl 2 | (only|or later|or any later version|licen[cs]e)
3 | gpl-3.0 | gpl 3 | (only|or later|or any later version|licen[cs]e)
3 | gpl-2.0-classpath | gpl 2 | 0 with classpath exception
3 | gpl-2.0-classpath | gplv2 | (with|plus) (the )?classpath exception
3 | gpl-2.0-classpath | classpath exception | to the gpl
3 | lgpl-2.0 | lgplv2 | ( 0)?( only| or later)?
3 | lgpl-2.1 | lgplv2 | 1( only| or later| or any later version)?
3 | lgpl-3.0 | lgplv3 | ( 0)?( only| or later| or any later version)?
3 | lgpl-2.0 | lgpl2 | ( 0)?( only| or later)?
3 | lgpl-2.1 | lgpl2 | 1( only| or later)?
3 | lgpl-2.1 | lgplv21 | ( only| or later)?
3 | lgpl-2.1 | lgpl21 | ( only| or later)?
3 | lgpl-3.0 | lgpl3 | ( 0)?( only| or later)?
3 | lgpl-2.0 | lgpl 2 | 0( only| or later)?
3 | lgpl-2.1 | lgpl version | 2 1
3 | lgpl-3.0 | lgpl version | 3( 0)?
3 | lgpl-2.1 | gnu lesser | general public licen[cs]e (as published by the free software foundation )?(either )?(version |v ?)?2 1
3 | lgpl-3.0 | gnu lesser | general public licen[cs]e (as published by the free software foundation )?(either )?(version |v ?)?3( 0)?
3 | lgpl-2.1 | gnu lgpl | (version |v ?)?2 1
3 | lgpl-3.0 | gnu lgpl | (version |v ?)?3( 0)?
2 | lgpl | gnu lgpl |
2 | lgpl | lgpl license |
2 | lgpl | lgpl licence |
2 | lgpl | lgpl licensed |
2 | lgpl | lesser gpl | ( licen[cs]e)?
3 | agpl-1.0 | affero general | public licen[cs]e (version |v ?)?1( 0)?
3 | agpl-3.0 | affero general | public licen[cs]e (version |v ?)?3( 0)?( only| or later)?
3 | agpl-3.0 | agplv3 | ( 0)?( only| or later| or any later version)?
3 | agpl-3.0 | agpl3 | ( 0)?( only| or later| or any later version)?
3 | agpl-3.0 | agpl version | 3( 0)?
3 | agpl-3.0 | gnu agpl | (version |v ?)?3( 0)?
3 | agpl-1.0 | agplv1 | ( 0)?
2 | agpl | gnu agpl |
2 | agpl | agpl license |
2 | agpl | agpl licensed |
2 | agpl | affero gpl | ( licen[cs]e)?
3 | gfdl-1.1 | gnu free | documentation licen[cs]e (version |v ?)?1 1
3 | gfdl-1.2 | gnu free | documentation licen[cs]e (version |v ?)?1 2
3 | gfdl-1.3 | gnu free | documentation licen[cs]e v ?1 3
3 | gfdl-1.2 | gfdl 1 | 2( only| or later)?
3 | gfdl-1.3 | gfdl 1 | 3( only| or later)?
3 | gfdl-1.3 | gfdlv1 | 3
3 | gfdl-1.2 | gfdlv1 | 2
2 | gfdl | gnu fdl |
2 | gfdl | gfdl license |
3 | mpl-1.0 | mozilla public | licen[cs]e (version |v ?)?1 0
3 | mpl-1.1 | mozilla public | licen[cs]e v1 1
3 | mpl-2.0 | mozilla public | licen[cs]e (version |v ?)?2( 0)?
3 | mpl-1.1 | mpl 1 | 1
3 | mpl-2.0 | mplv2 | ( 0)?
3 | mpl-2.0 | mpl2 | ( 0)?
3 | mpl-2.0 | mpl v2 | ( 0)?
3 | mpl-2.0 | mpl version | 2( 0)?
3 | mpl-1.1 | mplv1 | 1
2 | mpl | mpl license |
3 | npl-1.1 | netscape public | licen[cs]e( (version |v ?)?1 1)?
3 | epl-1.0 | eclipse public | licen[cs]e v ?1( 0)?
3 | epl-2.0 | eclipse public | licen[cs]e v ?2( 0)?
3 | epl-1.0 | epl 1 | 0
3 | epl-1.0 | eplv1 | ( 0)?
3 | epl-2.0 | eplv2 | ( 0)?
3 | epl-1.0 | epl v1 | ( 0)?
3 | epl-2.0 | epl v2 | ( 0)?
3 | edl-1.0 | edl 1 | 0
3 | cddl-1.0 | cddl 1 | 0
3 | cddl-1.1 | cddl 1 | 1
3 | cddl-1.1 | common development | and distribution licen[cs]e (version |v ?)?1 1
3 | cddl-1.0 | cddlv1 | ( 0)?
2 | cddl | cddl license |
3 | cpl-1.0 | cpl 1 | 0
3 | cpal-1.0 | cpal 1 | 0
3 | eupl-1.1 | european union | public licen[cs]e (version |v ?)?1 1
3 | eupl-1.2 | european union | public licen[cs]e version 1 2
3 | eupl-1.1 | eupl 1 | 1
3 | eupl-1.2 | eupl 1 | 2
3 | eupl-1.2 | eupl v1 | 2
3 | eupl-1.2 | euplv1 | 2
3 | cecill-2.1 | cecill 2 | 1
3 | cecill-b | cecill b | ( licen[cs]e)?
3 | cecill-c | cecill c | ( licen[cs]e)?
2 | cecill | cecill license |
2 | cecill | cecill free | software licen[cs]e( agreement)?
3 | ms-pl | ms pl | ( licen[cs]e)?
3 | ms-rl | ms rl | ( licen[cs]e)?
3 | ms-lpl | microsoft limited | public licen[cs]e
3 | artistic-1.0 | artistic license | (version |v ?)?1( 0)?
3 | artistic-2.0 | artistic license | v ?2( 0)?
3 | artistic-2.0 | artistic 2 | 0
3 | artistic-1.0 | artistic 1 | 0
3 | clarified-artistic | clarified artistic | licen[cs]e
2 | artistic | same terms | as perl( 5)?( itself)?
3 | bsl-1.0 | boost license | ( (version |v ?)?1 0)?
3 | bsl-1.0 | bsl 1 | 0
3 | busl-1.1 | busl 1 | 1
3 | busl-1.1 | bsl 1 | 1
3 | sspl-1.0 | sspl 1 | 0
3 | sspl-1.0 | ssplv1 | ( 0)?
3 | sspl-1.0 | sspl license |
3 | elastic-2.0 | elastic license | v2( 0)?
3 | elastic-2.0 | elv2 |
3 | commons-clause | commons clause | ((licen[cs]e )?condition( v1 0)?|licen[cs]e)
3 | polyform-noncommercial-1.0 | polyform noncommercial | licen[cs]e( 1 0 0)?
3 | polyform-small-business-1.0 | polyform small | business licen[cs]e( 1 0 0)?
3 | polyform-shield-1.0 | polyform shield | licen[cs]e( 1 0 0)?
3 | parity-7.0 | parity public | licen[cs]e( 7 0 0)?
3 | prosperity-3.0 | prosperity public | licen[cs]e( 3 0 0)?
3 | functional-source | functional source | licen[cs]e( version 1 1)?
3 | fair | fair source | licen[cs]e
3 | zlib | zlib licence |
3 | zlib | zlib licensed |
3 | zlib | libpng license |
3 | zlib | altered source | versions must be plainly marked as such
3 | libpng-2.0 | png reference | library licen[cs]e( version 2)?
3 | bzip2-1.0.6 | bzip2 license |
3 | wtfpl | wtfpl | ( (version |v ?)?2)?( licen[cs]e)?
3 | wtfpl | do what | the f.{1,5} you want to public licen[cs]e
3 | unlicense | unlicense license |
3 | unlicense | unlicense org |
3 | psf-2.0 | psf license | ( (version |v ?)?2)?
3 | python-2.0 | python license | ( (version |v ?)?2( 0)?)?
3 | cnri-python | cnri python | licen[cs]e
3 | php-3.0 | php license | (version |v ?)?3 0
3 | php-3.01 | php license | v ?3 01
3 | zend-2.0 | zend license | ( (version |v ?)?2( 0)?)?
3 | zpl-2.1 | zope public | licen[cs]e (version |v ?)?2 1
3 | zpl-2.0 | zope public | licen[cs]e (version |v ?)?2 0
2 | zpl | zope public | licen[cs]e( zpl)?
3 | zpl-2.1 | zpl 2 | 1
3 | openssl | openssl licence |
3 | openssl | openssl toolkit | licen[cs]e
3 | ssleay | ssleay license |
3 | ssleay | original ssleay | licen[cs]e
3 | postgresql | postgresql licence |
3 | ncsa | uiuc ncsa | open source licen[cs]e
3 | ncsa | ncsa open | source licen[cs]e
3 | llvm-exception | apache license | (version |v ?)?2 0 with llvm exceptions?
3 | ecl-2.0 | ecl 2 | 0
3 | osl-3.0 | osl 3 | 0
3 | osl-2.1 | open software | licen[cs]e (version |v ?)?2 1
3 | afl-3.0 | afl 3 | 0
3 | afl-2.1 | academic free | licen[cs]e (version |v ?)?2 1
3 | ofl-1.1 | sil ofl | ( (version |v ?)?1 1)?
3 | ofl-1.1 | ofl 1 | 1
3 | ofl-1.1 | open font | licen[cs]e (version |v ?)?1 1
3 | ubuntu-font-1.0 | ubuntu font | licen[cs]e( (version |v ?)?1 0)?
3 | bitstream-vera | bitstream vera | (fonts? )?(licen[cs]e|copyright)
3 | gust-font | gust font | licen[cs]e
3 | w3c | w3c license |
3 | w3c | w3c document | licen[cs]e
3 | unicode-dfs-2016 | unicode inc | licen[cs]e agreement( data files and software)?
3 | upl-1.0 | upl 1 | 0
3 | qpl-1.0 | qpl 1 | 0
3 | apsl-2.0 | apple public | source licen[cs]e( (version |v ?)?2 0)?
3 | apsl-2.0 | apsl 2 | 0
3 | lppl-1.3c | latex project | public licen[cs]e (version |v ?)?1 3c?
2 | lppl | latex project | public licen[cs]e
3 | lppl-1.3c | lppl 1 | 3c?
3 | ipa | ipa font | licen[cs]e( agreement)?( v1 0)?
3 | rpl-1.5 | reciprocal public | licen[cs]e( (version |v ?)?1 5)?
3 | rpsl-1.0 | realnetworks public | source licen[cs]e
3 | spl-1.0 | sun public | licen[cs]e( (version |v ?)?1 0)?
3 | watcom-1.0 | sybase open | watcom public licen[cs]e
3 | nasa-1.3 | nasa open | source agreement( (version |v ?)?1 3)?
3 | intel | intel open | source licen[cs]e
3 | lpl-1.02 | lucent public | licen[cs]e( (version |v ?)?1 02)?
3 | motosoto | motosoto open | source licen[cs]e
3 | nokia | nokia open | source licen[cs]e
3 | mulanpsl-2.0 | mulan permissive | software licen[cs]e( (version |v ?)?2)?
3 | mulanpsl-2.0 | mulan psl | v ?2
3 | blueoak-1.0.0 | blue oak | model licen[cs]e( 1 0 0)?
3 | hippocratic-2.1 | hippocratic license | ( (version |v ?)?[123]( [0-9])?)?
3 | beerware | beerware license |
3 | beerware | beer ware | licen[cs]e( revision 42)?
3 | json | json license |
3 | json | shall be | used for good not evil
3 | tcl | tcl tk | licen[cs]e
3 | icu | icu license |
3 | hpnd | historical permission | notice and disclaimer
3 | naist-2003 | naist license |
3 | oldap-2.8 | openldap public | licen[cs]e( (version |v ?)?2 8)?
3 | net-snmp | net snmp | licen[cs]e
3 | info-zip | info zip | licen[cs]e
3 | imagemagick | imagemagick license |
3 | libtiff | libtiff license |
3 | xfree86-1.1 | xfree86 license | ( 1 1)?
3 | gsoap-1.3b | gsoap public | licen[cs]e( 1 3b?)?
3 | sgi-b-2.0 | sgi free | software licen[cs]e( b)?( (version |v ?)?2 0)?
3 | nposl-3.0 | non profit | open software licen[cs]e( 3 0)?
3 | cern-ohl-1.2 | cern ohl | (version |v ?)?1 2
3 | cern-ohl-2.0 | cern ohl | (version |v ?)?2( [spw])?
2 | cern-ohl | cern open | hardware licen[cs]e
3 | tapr-ohl-1.0 | tapr open | hardware licen[cs]e
3 | solderpad-2.1 | solderpad hardware | licen[cs]e( (version |v ?)?2 1)?
3 | odbl-1.0 | odbl | ( (version |v ?)?1 0)?( licen[cs]e)?
3 | odc-by-1.0 | odc by | ( (version |v ?)?1 0)?
3 | odbl-1.0 | open data | commons open database licen[cs]e
3 | pddl-1.0 | open data | commons public domain dedication( and)? licen[cs]e
3 | cdla-permissive-2.0 | community data | licen[cs]e agreement permissive( (version |v ?)?[12] 0)?
3 | cdla-sharing-1.0 | community data | licen[cs]e agreement sharing( (version |v ?)?1 0)?
3 | etalab-2.0 | licence ouverte | ( open licence)?( (version |v ?)?2 0)?
3 | dl-de-by-2.0 | datenlizenz deutschland | namensnennung( (version )?2 0)?
3 | dl-de-zero-2.0 | datenlizenz deutschland | zero( (version )?2 0)?
3 | nlod-2.0 | norwegian licence | for open government data( nlod)?( 2 0)?
3 | ogl-canada-2.0 | open government | licen[cs]e canada( (version )?2 0)?
3 | ogl-2.0 | open government | licen[cs]e (version |v ?)?2 0
3 | cc0-1.0 | cc0 universal |
3 | cc0-1.0 | cc0 public | domain( dedication)?
3 | cc0-1.0 | cc zero | ( 1 0)?( licen[cs]e)?
3 | cc-by | creative commons | by( [1-4] [05])?
3 | cc-by-sa | creative commons | by sa( [1-4] [05])?
3 | cc-by-nd | creative commons | by nd( [1-4] [05])?
3 | cc-by-nc | creative commons | by nc( [1-4] [05])?
3 | cc-by-nc-sa | creative commons | by nc sa( [1-4] [05])?
3 | cc-by-nc-nd | creative commons | by nc nd( [1-4] [05])?
3 | cc-by | creativecommons org | licenses by [1-4] [05]
3 | cc-by-sa | creativecommons org | licenses by sa [1-4] [05]
3 | cc-by-nd | creativecommons org | licenses by nd [1-4] [05]
3 | cc-by-nc | creativecommons org | licenses by nc [1-4] [05]
3 | cc-by-nc-sa | creativecommons org | licenses by nc sa [1-4] [05]
3 | cc-by-nc-nd | creativecommons org | licenses by nc nd [1-4] [05]
3 | cc0-1.0 | creativecommons org | publicdomain zero 1 0
3 | public-domain | creativecommons org | publicdomain mark 1 0
3 | apache-2.0 | apache org | licenses license 2 0
3 | gpl | gnu org | (licenses|copyleft) gpl( html| txt)?
3 | lgpl | gnu org | (licenses|copyleft) lgpl( html| txt)?
3 | agpl | gnu org | licenses agpl( html| txt)?
3 | mpl-2.0 | mozilla org | mpl 2 0
3 | mit | opensource org | licen[cs]es? mit( license)?( php)?
3 | bsd | opensource org | licen[cs]es? bsd( license| [234] clause)?( php)?
3 | openrail-m | creativeml open | rail ?m( licen[cs]e)?
3 | openrail | open rail | (m )?licen[cs]e
3 | llama | llama 2 | community licen[cs]e( agreement)?
3 | llama | llama 3 | ([1-3] )?community licen[cs]e( agreement)?
3 | gemma | gemma terms | of use
3 | proprietary | all rights | reserved (reproduction|duplication|redistribution) .{0,40}prohibited
3 | proprietary | confidential and | proprietary
3 | proprietary | trade secrets | of .{1,60}(inc|ltd|llc|corp|corporation|gmbh)
3 | proprietary | unauthorised copying | of this file
3 | proprietary | proprietary license |
3 | proprietary | proprietary software | licen[cs]e
2 | commercial | commercial licence |
2 | non-commercial | noncommercial purposes | only
2 | non-commercial | non commercial | (purposes|research) only
2 | shareware | shareware license |
2 | freeware | freeware license |
2 | public-domain | publicdomain |
1 | license-notice | licenced under |
1 | license-notice | dual licensed | ( under)?
1 | license-notice | sublicense and | or sell copies
1 | license-notice | licence agreement |
1 | warranty | merchantability or | fitness for a particular purpose
1 | warranty | merchantability fitness | for a particular purpose
1 | copyright | copyright holders | (and|or) contributors
2 | apache | apache licensed |
2 | mpl | mozilla license |
3 | openrail | bigscience rail | ( licen[cs]e)?
3 | openrail | bigscience bloom | rail( licen[cs]e)?
"""

# Short names that follow "SPDX-License-Identifier:" or "license:" in file
# headers and package files; each makes one rule of priority 3 for either.
TAGGED = ("apache-2.0 mit isc bsd-2-clause bsd-3-clause gpl-2.0 gpl-3.0 lgpl-2.1 lgpl-3.0 agpl-3.0 mpl-2.0 "
          "epl-2.0 cc0-1.0 cc-by-4.0 cc-by-sa-4.0 unlicense zlib bsl-1.0 artistic-2.0 wtfpl").split()

# Phrases that are reported wherever they stand, whatever contains them.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def signature_rules() -> list[tuple[int, str, str, str]]:
    """(priority, label, keyword, pattern) of every signature; patterns start at the keyword."""
    rules = []
    for line in SIGNATURES.strip().splitlines():
        priority, label, keyword, rest = (part.strip() for part in line.split("|", 3))
        rules.append((int(priority), label, keyword, keyword + (rest if rest.startswith("( ") else f" {rest}".rstrip())))
    for tag in TAGGED:
        name = tag.replace("-", " ").replace(".", " ")
        rules.append((3, tag, "spdx license", f"spdx license identifier {name}"))
        rules.append((3, tag, f"license {name.split()[0]}", f"license {name}"))
    return rules
